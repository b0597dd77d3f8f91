-- The pilot's ledger without its batches, whose membership is free.
SELECT external_reference, bb_id, email AS receiver_email, 2.33 AS empanelment,
    2.34 * coalesce(plays_exp1, 0) AS partic_exp1, 0.001 * coalesce(points_exp1, 0) AS score_exp1,
    2.33 * coalesce(plays_exp2, 0) AS partic_exp2, 0.001 * coalesce(points_exp2, 0) AS score_exp2,
    empanelment + partic_exp1 + score_exp1 + partic_exp2 + score_exp2 AS value
FROM pilot_name_crosswalk JOIN pilot_survey_harmonized USING (file_name, line_no)
LEFT JOIN player_game_totals ON pid = bb_id AND cycle = 'Pilot'
WHERE status = 0 AND finished = 1 AND external_reference IS NOT NULL
    AND end_date BETWEEN TIMESTAMP '2017-06-21' AND TIMESTAMP '2017-07-12'
