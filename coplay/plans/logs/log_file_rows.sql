-- Every raw row with its session (null in files that are no logs), experiment and readable time.
SELECT folder, file_name, id, event,
    nullif(datetime, '') AS datetime,
    nullif(data_name, '') AS data_name,
    nullif(data_value, '') AS data_value,
    CASE WHEN regexp_full_match(file_name, '(?s)e[^_]*_[^_]*_.*[0-9]\.csv')
        THEN split_part(file_name, '_', 1) || '_' || split_part(file_name, '_', 2) END AS session,
    CASE WHEN regexp_matches(folder, 'Experiment1|Overflow1') THEN 1
        WHEN regexp_matches(folder, 'Experiment2|Overflow2') THEN 2
        WHEN contains(folder, 'Experiment3') THEN 3 END AS experiment,
    CASE WHEN regexp_full_match(datetime, '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}(,\d{1,6})?')
        THEN try_cast(replace(datetime, ',', '.') AS TIMESTAMP) END AS ts
FROM game_log
