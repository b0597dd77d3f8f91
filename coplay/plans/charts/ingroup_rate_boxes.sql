WITH points AS (
    SELECT outcome, ingroup, round_num, rate AS point,
        unnest(['condition', 'pairing', 'groups']) AS facet,
        unnest([condition, if(biased = 1, 'Biased', 'Unbiased'), if(identities = 1, '4', '2')]) AS level
    FROM ingroup_session_rates
), fenced AS (
    SELECT *, quantile_cont(point, [0.25, 0.5, 0.75]) OVER (PARTITION BY outcome, facet, level, ingroup, round_num) AS q,
        1.5 * (q[3] - q[1]) + 1e-9 AS reach, point BETWEEN q[1] - reach AND q[3] + reach AS inside
    FROM points WHERE point IS NOT NULL
)
SELECT outcome, facet, level, ingroup, round_num, count(*) AS n,
    max(q[1]) AS q1, max(q[2]) AS median, max(q[3]) AS q3,
    min(point) FILTER (inside) AS whisker_low, max(point) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS n_outliers
FROM fenced GROUP BY outcome, facet, level, ingroup, round_num
