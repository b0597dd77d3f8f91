-- The ledger without its batches, whose membership is free, and with the extras kept apart.
WITH people AS (
    SELECT *, CASE country WHEN 'MA' THEN 5 WHEN 'PH' THEN 25 ELSE 1 END AS factor
    FROM valid_survey_completes
    QUALIFY row_number() OVER (PARTITION BY external_data_reference ORDER BY end_date, response_id) = 1
), totals AS (
    SELECT empanel_id AS external_data_reference, sum(COLUMNS('_exp\d$'))::BIGINT
    FROM player_game_totals JOIN player_crosswalk USING (pid) WHERE cycle = 'Cycle1' GROUP BY 1
)
SELECT external_data_reference,
    array_to_string(list_transform(string_split(first_name, ''), lambda letter, place:
        CASE WHEN place > 1 AND regexp_matches(first_name[place - 1], '\pL') THEN lower(letter)
            ELSE upper(letter) END), '') AS first_name,
    receiver_email, country, 2.33 * factor AS empanelment,
    2.34 * coalesce(plays_exp1, 0) * factor AS partic_exp1,
    0.001 * coalesce(points_exp1, 0) * factor AS score_exp1,
    2.33 * coalesce(plays_exp2, 0) * factor AS partic_exp2,
    0.001 * coalesce(points_exp2, 0) * factor AS score_exp2,
    0.001 * coalesce(points_exp3, 0) * factor AS score_exp3,
    empanelment + partic_exp1 + score_exp1 + partic_exp2 + score_exp2 + score_exp3 AS value,
    CASE country WHEN 'PH' THEN 'PHP' ELSE 'USD' END AS currency,
    2.33 * (
        SELECT count(experiment_nbr) FROM staff_edits
        WHERE edit_kind = 'payment' AND empanelment_id = external_data_reference
    ) AS partic_extra
FROM people LEFT JOIN totals USING (external_data_reference)
