-- The leftmost cell under each heading of each line, also read as a whole number.
SELECT file_name, line_no, kind, column_name AS name, arg_min(value, position) AS text,
    CASE WHEN regexp_full_match(text, '_?-?[0-9]{1,9}(\.0)?')
        THEN ltrim(text, '_')::DOUBLE::INTEGER END AS whole
FROM pilot_file_cells GROUP BY file_name, line_no, kind, column_name
