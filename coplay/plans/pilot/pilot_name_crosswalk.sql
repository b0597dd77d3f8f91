WITH entries AS (
    SELECT DISTINCT last_name, first_name, regexp_replace(userid, '\.0$', '') AS bb_id
    FROM pilot_lines WHERE kind = 'roster' AND bb_id NOT IN ('', 'nan')
)
SELECT file_name, line_no, bb_id, count(bb_id) OVER (PARTITION BY file_name, line_no) AS n_matches
FROM pilot_survey_harmonized LEFT JOIN entries USING (last_name, first_name)
