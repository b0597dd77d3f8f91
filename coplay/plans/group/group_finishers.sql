-- The vertices of each session's final network.
WITH decisions AS (
    SELECT *, playerid AS pid, round_num = max(round_num) OVER (PARTITION BY session) AS is_final
    FROM group_cooperation_table
), players AS (
    SELECT session, pid, avg(decision0d1c) AS prob_cooperate,
        min(own_group) FILTER (is_final) AS final_group
    FROM decisions GROUP BY session, pid
)
SELECT session, pid, prob_cooperate, score, final_group, av_coop
FROM players
JOIN (
    SELECT session, pid, max(score) AS score FROM final_scores
    WHERE folder = 'Cycle1-Experiment2' GROUP BY ALL
) USING (session, pid)
JOIN (SELECT session, avg(decision0d1c) AS av_coop FROM decisions WHERE is_final GROUP BY ALL)
    USING (session)
