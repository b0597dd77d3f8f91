SELECT pid AS id, split_part(session, '_', 1) AS experiment,
    CASE WHEN contains(file_name, 'control') THEN 'control' ELSE 'treatment' END AS treat_status,
    session, file_name AS mailing
FROM session_starts JOIN contacts USING (pid)
WHERE contains(folder, 'Cycle1') AND regexp_matches(file_name, '^mailing_.*(control|treatment)')
