WITH delays AS (
    SELECT DISTINCT folder, session, pid, round, CASE experiment WHEN 1 THEN id END AS id,
        date_diff('second', min(ts) OVER (PARTITION BY folder, session, round), ts) AS delay
    FROM game_decisions WHERE ts IS NOT NULL
)
SELECT folder, session, pid, count(*) AS n_delays, avg(delay) AS secs_to_decision
FROM delays WHERE pid NOT LIKE 'dummy%' GROUP BY ALL
