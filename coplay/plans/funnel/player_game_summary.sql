WITH merged AS (
    SELECT right(folder, 1) AS game, *
    FROM (SELECT folder, session, pid, 1 AS logged_in, device FROM last_login_before_start)
    FULL JOIN (
        SELECT folder, session, pid, 1 AS passed_training, frac_q_correct FROM training_outcomes
    ) USING (folder, session, pid)
    FULL JOIN (
        SELECT folder, session, pid, count(*) FILTER (played > 0) AS n_rounds
        FROM rounds_played GROUP BY folder, session, pid
    ) USING (folder, session, pid)
    FULL JOIN (SELECT folder, session, pid, max(score) AS end_score FROM final_scores GROUP BY ALL)
        USING (folder, session, pid)
    LEFT JOIN decision_latency USING (folder, session, pid)
    WHERE folder IN ('Cycle1-Experiment1', 'Cycle1-Experiment2')
)
SELECT game::INTEGER AS experiment, pid, count(*) OVER (PARTITION BY folder, pid) AS times_played,
    session, logged_in, device, passed_training, frac_q_correct, n_rounds, secs_to_decision, end_score
FROM merged
QUALIFY row_number() OVER (PARTITION BY folder, pid
    ORDER BY split_part(session, '_', 2) DESC, split_part(session, '_', 1) DESC) = 1
