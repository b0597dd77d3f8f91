WITH plays AS (
    SELECT folder, experiment, session, pid, coalesce(sum(score), 0) AS points
    FROM session_starts LEFT JOIN final_scores USING (folder, experiment, session, pid)
    WHERE experiment IS NOT NULL AND regexp_matches(folder, 'Cycle1|Pilot')
    GROUP BY folder, experiment, session, pid
)
SELECT CASE WHEN contains(folder, 'Cycle1') THEN 'Cycle1' ELSE 'Pilot' END AS cycle, pid,
    count(*) FILTER (experiment = 1) AS plays_exp1, count(*) FILTER (experiment = 2) AS plays_exp2,
    sum(if(experiment = 1, points, 0))::BIGINT AS points_exp1,
    sum(if(experiment = 2, points, 0))::BIGINT AS points_exp2,
    sum(if(experiment = 3, points, 0))::BIGINT AS points_exp3
FROM plays GROUP BY 1, 2
