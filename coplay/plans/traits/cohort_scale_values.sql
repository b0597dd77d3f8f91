-- Every known scale value, labelled by whether its person ever logged in.
UNPIVOT (
    SELECT COLUMNS(* EXCLUDE (response_id, external_data_reference))::DOUBLE,
        CASE WHEN external_data_reference IN (
            SELECT empanel_id FROM player_crosswalk JOIN session_starts USING (pid)
        ) THEN 'player' ELSE 'other' END AS cohort
    FROM survey_scale_scores
) ON COLUMNS(* EXCLUDE cohort) INTO NAME scale VALUE score
