SELECT condition, num_neighbors, sum(size)::BIGINT AS n_rows, count(*) AS n_sessions,
    quantile_cont(rate, 0.25) AS q1, quantile_cont(rate, 0.5) AS median,
    quantile_cont(rate, 0.75) AS q3
FROM (
    SELECT condition, num_neighbors, session, count(*) AS size, avg(action) AS rate
    FROM network_cooperation_table GROUP BY ALL
)
GROUP BY condition, num_neighbors
