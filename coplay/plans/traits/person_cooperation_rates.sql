SELECT experiment, response_id, empanel_id, n_sessions, n_decisions, prob_cooperate, q11 AS age,
    comm_orient_scale
FROM (
    SELECT experiment, empanel_id, count(DISTINCT session) AS n_sessions,
        count(decision) AS n_decisions, avg(decision) AS prob_cooperate
    FROM analysed_decisions GROUP BY ALL
)
JOIN survey_scale_scores ON external_data_reference = empanel_id
JOIN intake_survey USING (response_id)
