WITH earliest AS (
    SELECT * FROM intake_survey WHERE external_data_reference <> ''
    QUALIFY row_number() OVER (
        PARTITION BY external_data_reference ORDER BY start_date NULLS LAST, response_id) = 1
)
SELECT external_data_reference, response_id,
    list_count([*COLUMNS('^q([6-9]_\d+|32_\d|[12]\d|3[0-8])$')])::INTEGER AS answered,
    (q3 IS NULL)::INTEGER AS stop_prior_to_consent,
    CASE WHEN q3 IS NOT NULL THEN (q6_1 IS NULL)::INTEGER END AS stop_at_consent,
    CASE WHEN q6_1 IS NOT NULL THEN (answered < 0.9 * 86)::INTEGER END AS stop_at_other_point,
    (q39 IS NOT NULL)::INTEGER AS completed_empanelment,
    date_diff('microsecond', start_date, end_date) / 60e6 AS survey_minutes
FROM earliest WHERE status = 0
