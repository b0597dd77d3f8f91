-- All the values whose percentiles approx_latency_quantiles estimates.
SELECT experiment, coalesce(device, 'Unknown') AS device, list(secs_to_decision) AS latencies
FROM decision_latency
JOIN (SELECT DISTINCT folder, experiment FROM game_decisions) USING (folder)
LEFT JOIN last_login_before_start USING (folder, session, pid)
GROUP BY ALL
