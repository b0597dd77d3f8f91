WITH members AS (
    SELECT external_data_reference,
        date_diff('day', min(try_strptime(membership_start_date, '%m/%d/%Y')) FILTER (
            regexp_full_match(membership_start_date, '\d\d?/\d\d?/\d{4}')
        ), TIMESTAMP '2017-10-12')::INTEGER AS days_with_panel
    FROM panel_members WHERE external_data_reference <> '' GROUP BY 1
), games AS (
    SELECT pid AS bb_id, count(logged_in) AS logins, count(end_score) AS finishes,
        max((end_score IS NULL)::INTEGER) FILTER (experiment = 1 AND logged_in = 1) AS exp1_dropped,
        max((end_score IS NULL)::INTEGER) FILTER (experiment = 2 AND logged_in = 1) AS exp2_dropped
    FROM player_game_summary GROUP BY pid
)
SELECT external_data_reference,
    CASE WHEN response_id IS NULL THEN 'panel' ELSE 'empanelment' END AS source,
    response_id, bb_id, days_with_panel, survey_minutes,
    stop_prior_to_consent, stop_at_consent, stop_at_other_point, completed_empanelment,
    coalesce(n_signups, 0) AS nbr_experiment_signups,
    coalesce(logins, 0)::INTEGER AS nbr_experiment_login,
    coalesce(finishes, 0)::INTEGER AS nbr_experiment_complete,
    coalesce(logins - finishes, 0)::INTEGER AS nbr_experiment_dropped, exp1_dropped, exp2_dropped
FROM survey_funnel_flags FULL JOIN members USING (external_data_reference)
LEFT JOIN (
    SELECT empanel_id AS external_data_reference, min(pid) AS bb_id FROM player_crosswalk GROUP BY 1
) USING (external_data_reference)
LEFT JOIN signup_matrix USING (external_data_reference)
LEFT JOIN games USING (bb_id)
