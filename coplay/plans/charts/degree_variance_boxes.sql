WITH points AS (
    SELECT condition, var_samp(num_neighbors) AS point
    FROM network_cooperation_table GROUP BY condition, session
), fenced AS (
    SELECT *, quantile_cont(point, [0.25, 0.5, 0.75]) OVER (PARTITION BY condition) AS q,
        1.5 * (q[3] - q[1]) + 1e-9 AS reach, point BETWEEN q[1] - reach AND q[3] + reach AS inside
    FROM points WHERE point IS NOT NULL
)
SELECT condition, count(*) AS n,
    max(q[1]) AS q1, max(q[2]) AS median, max(q[3]) AS q3,
    min(point) FILTER (inside) AS whisker_low, max(point) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS n_outliers
FROM fenced GROUP BY condition
