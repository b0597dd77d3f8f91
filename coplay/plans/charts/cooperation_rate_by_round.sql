SELECT experiment, condition, round, count(*) AS decisions, sum(decision)::BIGINT AS cooperations,
    avg(decision) AS rate
FROM analysed_decisions WHERE decision IS NOT NULL GROUP BY experiment, condition, round
