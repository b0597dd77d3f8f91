SELECT response.response_id, external_reference, answer.response_id AS schedule_response_id,
    CASE WHEN answer.kind IS NOT NULL THEN (q1 IS NOT NULL)::INTEGER END
        AS completed_experiment_survey,
    contains(q1, '8pm')::INTEGER AS agreed_exp1, contains(q1, '9pm')::INTEGER AS agreed_exp2,
    contains(q1, '10pm')::INTEGER AS agreed_exp3
FROM pilot_survey_harmonized response
LEFT JOIN (SELECT * FROM pilot_lines WHERE kind = 'schedule') answer USING (external_reference)
WHERE source = 'complete'
