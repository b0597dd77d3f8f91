WITH files AS (
    SELECT file_name, split_part(file_name, '_', 1) AS kind, min(line_no) AS header_no,
        arg_min(line, line_no) AS header,
        CASE WHEN kind IN ('completes', 'schedule')
                THEN min(line_no) FILTER (regexp_matches(line, '^"?\{'))
            WHEN kind = 'breakoffs' THEN list(line_no ORDER BY line_no)[2]
            ELSE min(line_no) END AS data_after
    FROM pilot_files GROUP BY file_name
), marked AS (
    SELECT *, len(string_split(header, ',')) AS commas, len(string_split(header, ';')) AS semicolons,
        len(string_split(header, chr(9))) AS tabs,
        CASE WHEN commas >= greatest(semicolons, tabs) THEN ','
            WHEN semicolons >= tabs THEN ';' ELSE chr(9) END AS mark,
        '("(?:[^"]|"")*"|[^"' || mark || '][^' || mark || ']*|)' || mark AS pattern
    FROM files
), split AS (
    SELECT file_name, line_no, kind, header_no, data_after,
        list_transform(regexp_extract_all(line || mark, pattern, 1), lambda cell:
            CASE WHEN starts_with(cell, '"') THEN replace(cell[2:-2], '""', '"') ELSE cell END
        ) AS cells
    FROM pilot_files JOIN marked USING (file_name)
    WHERE regexp_full_match(line || mark, '(?:' || pattern || ')+')
), spread AS (
    SELECT body.file_name, body.line_no, generate_subscripts(body.cells, 1)::INTEGER AS position,
        body.kind, nullif(unnest(head.cells), '') AS column_name, unnest(body.cells) AS value
    FROM split body JOIN split head ON head.file_name = body.file_name AND head.line_no = body.header_no
    WHERE body.line_no > body.data_after AND len(body.cells) = len(head.cells)
)
SELECT * FROM spread WHERE value <> ''
