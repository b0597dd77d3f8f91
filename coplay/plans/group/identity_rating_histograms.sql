WITH ranged AS (
    SELECT *, min(rating) OVER own AS lo, max(rating) OVER own AS hi,
        ceil(log2(count(*) OVER own) + 1) AS bins
    FROM identity_rating_values WHERE rating IS NOT NULL
    WINDOW own AS (PARTITION BY variable)
), binned AS (
    SELECT *, CASE WHEN rating = lo THEN 1
        ELSE least(ceil(bins * (rating - lo) / (hi - lo)), bins) END::INTEGER AS bin
    FROM ranged
)
SELECT variable, bin, lo + (bin - 1) * (hi - lo) / bins AS bin_low,
    lo + bin * (hi - lo) / bins AS bin_high, count(*) AS n
FROM binned GROUP BY ALL
