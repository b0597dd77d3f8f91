WITH binned AS (
    SELECT *, min(round1_rows) OVER game AS lo, max(round1_rows) OVER game AS hi,
        CASE WHEN round1_rows = lo THEN 1
            ELSE (30 * (round1_rows - lo) + hi - lo - 1) // (hi - lo) END::INTEGER AS bin
    FROM session_sizes WHERE round1_rows > 0 WINDOW game AS (PARTITION BY experiment)
)
SELECT experiment, condition, bin, lo + (bin - 1) * (hi - lo) / 30 AS bin_low,
    lo + bin * (hi - lo) / 30 AS bin_high, count(*) AS n_sessions
FROM binned GROUP BY ALL
