SELECT variable, count(rating) AS n, count(given.variable) - count(rating) AS n_null,
    min(rating) AS minimum, quantile_cont(rating, 0.25) AS q1, quantile_cont(rating, 0.5) AS median,
    avg(rating) AS mean, quantile_cont(rating, 0.75) AS q3, max(rating) AS maximum
FROM (SELECT unnest(['distance_scale', 'overlap_scale']) AS variable)
LEFT JOIN identity_rating_values given USING (variable)
GROUP BY variable
