SELECT experiment, coalesce(condition, 'All') AS condition, count(DISTINCT session) AS n_sessions,
    count(DISTINCT pid) AS n_players, count(DISTINCT empanel_id) AS n_people,
    count(*) FILTER (round = 1) AS round1_rows, count(*) AS n_rows
FROM analysed_decisions GROUP BY GROUPING SETS ((experiment, condition), (experiment))
