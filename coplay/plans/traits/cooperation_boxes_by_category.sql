WITH points AS (
    SELECT experiment, variable, level, CASE WHEN level > 0 THEN answers[level] END AS label, point
    FROM (
        SELECT experiment, prob_cooperate AS point,
            unnest(['q12', 'q13', 'q14', 'q17', 'q22', 'q23', 'q24', 'q27', 'q29']) AS variable,
            unnest([q12, q13, q14, q17, q22, q23, q24, q27, q29]) AS level
        FROM person_cooperation_rates JOIN intake_survey USING (response_id)
    ) LEFT JOIN codebook ON codebook.label = variable
    WHERE level IS NOT NULL
), fenced AS (
    SELECT *, quantile_cont(point, [0.25, 0.5, 0.75]) OVER (PARTITION BY experiment, variable, level, label) AS q,
        1.5 * (q[3] - q[1]) + 1e-9 AS reach, point BETWEEN q[1] - reach AND q[3] + reach AS inside
    FROM points WHERE point IS NOT NULL
)
SELECT experiment, variable, level, label, count(*) AS n,
    max(q[1]) AS q1, max(q[2]) AS median, max(q[3]) AS q3,
    min(point) FILTER (inside) AS whisker_low, max(point) FILTER (inside) AS whisker_high,
    count(*) FILTER (NOT inside) AS n_outliers,
    median - 1.58 * (q3 - q1) / sqrt(n) AS notch_low,
    median + 1.58 * (q3 - q1) / sqrt(n) AS notch_high
FROM fenced GROUP BY experiment, variable, level, label
