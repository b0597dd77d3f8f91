WITH extents AS (
    SELECT 1 AS experiment, session, count(*) FILTER (round = 1) AS players,
        count(DISTINCT round) AS played
    FROM network_decisions JOIN network_degree_by_round USING (session, pid, round)
    GROUP BY session
    UNION ALL
    SELECT 2, session, count(DISTINCT playerid), count(DISTINCT round_num)
    FROM group_decisions GROUP BY session
), judged AS (
    SELECT experiment, session, coalesce(players, 0) AS size, coalesce(played, 0) AS n_rounds,
        CASE WHEN experiment = 1 AND condition = 'Other' THEN 'condition'
            WHEN size < 8 THEN 'players'
            WHEN experiment = 1 AND n_rounds < 2 THEN 'rounds' END AS reason
    FROM session_conditions LEFT JOIN extents USING (experiment, session)
    WHERE experiment IN (1, 2)
)
SELECT * FROM judged WHERE reason IS NOT NULL
