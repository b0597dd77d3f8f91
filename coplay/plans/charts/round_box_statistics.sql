WITH points AS (
    SELECT if(experiment = 1, 'network_rate', 'group_rate') AS measure, condition, round,
        avg(decision) AS point
    FROM analysed_decisions GROUP BY experiment, condition, round, session
    UNION ALL
    SELECT 'neighbors', condition, round, num_neighbors FROM network_cooperation_table
), fenced AS (
    SELECT *, quantile_cont(point, [0.25, 0.5, 0.75]) OVER (PARTITION BY measure, condition, round) AS q,
        1.5 * (q[3] - q[1]) + 1e-9 AS reach, point BETWEEN q[1] - reach AND q[3] + reach AS inside
    FROM points WHERE point IS NOT NULL
)
SELECT measure, condition, round, count(*) AS n,
    max(q[1]) AS q1, max(q[2]) AS median, max(q[3]) AS q3,
    min(point) FILTER (inside) AS whisker_low, max(point) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS n_outliers
FROM fenced GROUP BY measure, condition, round
