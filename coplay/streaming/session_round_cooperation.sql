SELECT session, round, count(*) AS decisions, sum(action)::BIGINT AS cooperations, avg(action) AS rate
FROM network_decisions GROUP BY session, round
