WITH human AS (SELECT * FROM game_decisions WHERE pid NOT LIKE 'dummy%')
SELECT folder, session, pid, round,
    CASE experiment WHEN 1 THEN count(id) ELSE least(count(id), 1) END AS played
FROM (SELECT DISTINCT folder, experiment, session, pid FROM human)
JOIN (SELECT DISTINCT folder, session, round FROM human) USING (folder, session)
LEFT JOIN human USING (folder, experiment, session, pid, round)
GROUP BY folder, experiment, session, pid, round
