SELECT request.session, request.round,
    CASE WHEN asker.pid IS NULL THEN request.pid ELSE request.nid END AS pid, count(*) AS lost
FROM rewiring_resolution request
LEFT JOIN network_dropouts asker ON asker.session = request.session
    AND asker.pid = request.pid AND asker.drop_round = request.round
LEFT JOIN network_dropouts asked ON asked.session = request.session
    AND asked.pid = request.nid AND asked.drop_round = request.round
LEFT JOIN (SELECT DISTINCT * FROM network_start_ties) tie ON tie.session = request.session
    AND tie.u = least(request.pid, request.nid) AND tie.v = greatest(request.pid, request.nid)
WHERE (asker.pid IS NULL) <> (asked.pid IS NULL)
    AND (overall_action = 1 OR (overall_action = 0 AND tie.u IS NOT NULL))
GROUP BY 1, 2, 3
