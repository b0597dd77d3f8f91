SELECT experiment, session, condition, count(*) FILTER (round = 1) AS round1_rows,
    count(*) AS n_rows, max(round) AS last_round
FROM analysed_decisions GROUP BY experiment, session, condition
