WITH coded AS (
    SELECT file_name, line_no, name, CASE WHEN kind = 'completes' AND answers IS NOT NULL
        THEN list_position(answers, text) ELSE whole END AS code
    FROM pilot_named_cells LEFT JOIN codebook ON label = name
), answered AS (
    SELECT file_name, line_no,
        max(code) FILTER (name = 'q3') AS q3, max(code) FILTER (name = 'q6_1') AS q6_1,
        max(code) FILTER (name = 'q9_1') AS q9_1, max(code) FILTER (name = 'q11') AS q11,
        max(code) FILTER (name = 'q22') AS q22, max(code) FILTER (name = 'q39') AS q39,
        (count(code) FILTER (regexp_full_match(name, 'q([6-9]_\d+|32_\d|[12]\d|3[0-8])')))::INTEGER
            AS n_answered
    FROM coded GROUP BY file_name, line_no
)
SELECT file_name, line_no, CASE kind WHEN 'completes' THEN 'complete' ELSE 'partial' END AS source,
    response_id, external_reference, email,
    CASE WHEN regexp_full_match(end_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}')
        THEN try_cast(end_text AS TIMESTAMP) END AS end_date,
    finished, CASE kind WHEN 'completes' THEN status END AS status,
    CASE kind WHEN 'completes' THEN last_name
        ELSE nullif(trim(split_part(full_name, ',', 1), ' '), '') END AS last_name,
    CASE kind WHEN 'completes' THEN first_name
        ELSE nullif(trim(split_part(full_name, ',', 2), ' '), '') END AS first_name,
    q3, q6_1, q9_1, q11, q22, q39, n_answered
FROM pilot_lines JOIN answered USING (file_name, line_no)
WHERE kind IN ('completes', 'breakoffs')
