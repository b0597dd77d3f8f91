WITH grid AS (
    SELECT scale, point::INTEGER AS point, lo + point * (hi - lo) / 511 AS x
    FROM (
        SELECT scale, min(score) - 1 AS lo, max(score) + 1 AS hi, unnest(range(512)) AS point
        FROM cohort_scale_values GROUP BY scale
    )
), cohorts AS (
    SELECT scale, cohort, stddev_samp(score) AS sd,
        quantile_cont(score, 0.75) - quantile_cont(score, 0.25) AS iqr,
        0.9 * if(iqr = 0, sd, least(sd, iqr / 1.34)) * pow(count(*), -0.2) AS bandwidth
    FROM cohort_scale_values GROUP BY scale, cohort HAVING count(DISTINCT score) > 1
), smoothed AS (
    SELECT scale, cohort, point, x, bandwidth,
        avg(exp(-pow((x - score) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS density
    FROM cohort_scale_values JOIN cohorts USING (scale, cohort) JOIN grid USING (scale)
    GROUP BY ALL
)
SELECT * REPLACE (if(density < 1e-12, 0, density) AS density) FROM smoothed
