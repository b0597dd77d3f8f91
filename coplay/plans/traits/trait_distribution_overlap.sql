WITH strips AS (
    SELECT scale, player.density AS f, other.density AS g, least(f, g) AS shared,
        f + g + lag(f + g) OVER along AS both_strip, shared + lag(shared) OVER along AS shared_strip
    FROM trait_density_curves player JOIN trait_density_curves other USING (scale, point)
    WHERE player.cohort = 'player' AND other.cohort = 'other'
    WINDOW along AS (PARTITION BY scale ORDER BY point)
), others AS (
    SELECT scale, count(*) AS n_other, avg(score) AS centre, 1.96 * stddev_samp(score) AS reach
    FROM cohort_scale_values WHERE cohort = 'other' GROUP BY scale
)
SELECT scale, count(*) AS n_player, n_other, overlap,
    100 * avg((abs(score - centre) < reach)::INTEGER) AS within_pct
FROM cohort_scale_values JOIN others USING (scale)
JOIN (SELECT scale, 2 * sum(shared_strip) / sum(both_strip) AS overlap FROM strips GROUP BY scale)
    USING (scale)
WHERE cohort = 'player' GROUP BY scale, n_other, overlap
