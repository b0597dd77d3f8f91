SELECT data_value AS pid,
    count(DISTINCT session) FILTER (experiment = 1) AS sessions_exp1,
    count(DISTINCT session) FILTER (experiment = 2) AS sessions_exp2,
    min(ts) AS first_login, max(ts) AS last_login
FROM log_file_rows
WHERE folder IN ('Cycle1-Experiment1', 'Cycle1-Experiment2') AND session IS NOT NULL
    AND event = 'clientLogIn' AND data_name = 'clientId' AND data_value IS NOT NULL
GROUP BY data_value
