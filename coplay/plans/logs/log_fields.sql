-- Each field of each event, as text, as a whole number and as a number.
SELECT folder, experiment, session, id, event, data_name AS name, max(data_value) AS text,
    CASE WHEN regexp_full_match(text, '_?-?[0-9]{1,9}(\.0)?')
        THEN ltrim(text, '_')::DOUBLE::INTEGER END AS whole,
    CASE WHEN regexp_full_match(text, '_?-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')
        THEN try_cast(ltrim(text, '_') AS DOUBLE) END AS number
FROM log_file_rows
WHERE session IS NOT NULL AND data_name IS NOT NULL AND data_value IS NOT NULL
GROUP BY folder, experiment, session, id, event, data_name
