WITH responses AS (
    SELECT source, response_id, external_reference, bb_id,
        CASE WHEN q6_1 IS NOT NULL THEN (n_answered < 0.95 * 86)::INTEGER END AS stop_at_other_point,
        (q39 IS NOT NULL)::INTEGER AS completed_empanelment
    FROM pilot_name_crosswalk JOIN pilot_survey_harmonized USING (file_name, line_no)
), listed AS (
    SELECT external_reference, bool_or(kind = 'extra') AS invited,
        min(try_cast(ltrim(membership_start, '_') AS DOUBLE)) FILTER (kind = 'panel'
            AND regexp_full_match(membership_start, '_?-?\d+(\.\d+)?([eE][-+]?\d+)?')) AS joined
    FROM pilot_lines WHERE kind IN ('extra', 'panel') AND external_reference IS NOT NULL GROUP BY 1
), players AS (
    SELECT pid AS bb_id, count(login_ts) AS logins, max(score) AS best_score
    FROM (
        SELECT folder, pid, login_ts FROM last_login_before_start
        UNION ALL BY NAME SELECT folder, pid FROM training_outcomes
        UNION ALL BY NAME SELECT folder, pid FROM rounds_played
        UNION ALL BY NAME SELECT folder, pid, score FROM final_scores
    ) WHERE contains(folder, 'Pilot') GROUP BY pid
), everyone AS (
    SELECT * FROM responses
    UNION ALL BY NAME
    SELECT CASE WHEN invited THEN 'dist1k' ELSE 'panel' END AS source, external_reference
    FROM listed ANTI JOIN responses USING (external_reference)
    UNION ALL BY NAME
    SELECT 'bb' AS source, bb_id FROM players ANTI JOIN responses USING (bb_id)
    WHERE regexp_matches(bb_id, '^[0-9]')
)
SELECT source, response_id, external_reference, bb_id,
    CASE WHEN invited THEN 1 ELSE 2 END AS sample_allocation,
    date_diff('day', DATE '1582-10-14', DATE '2017-07-12') - joined / 86400 AS days_with_panel,
    stop_at_other_point, completed_empanelment, coalesce(logins, 0) AS n_logins, best_score
FROM everyone LEFT JOIN listed USING (external_reference) LEFT JOIN players USING (bb_id)
