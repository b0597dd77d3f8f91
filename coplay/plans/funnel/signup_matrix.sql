WITH slots AS (
    SELECT employee_key_value AS external_data_reference,
        list(DISTINCT try_cast(ltrim(experiment_id, '_') AS DOUBLE)::INTEGER) AS slots
    FROM signups
    WHERE employee_key_value <> '' AND regexp_full_match(experiment_id, '_?-?[0-9]{1,9}(\.0)?')
    GROUP BY 1
)
SELECT external_data_reference,
    (1 IN slots)::INTEGER AS exp1, (2 IN slots)::INTEGER AS exp2, (3 IN slots)::INTEGER AS exp3,
    (4 IN slots)::INTEGER AS exp4, (5 IN slots)::INTEGER AS exp5, (6 IN slots)::INTEGER AS exp6,
    len(slots) AS n_signups
FROM slots
