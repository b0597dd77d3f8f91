SELECT own.session, own.round, own.pid, own.nid, own.id, own.code,
    CASE WHEN mirror.id > own.id THEN mirror.code ELSE 0 END AS alt_code,
    CASE WHEN mirror.id < own.id THEN 1 ELSE 0 END AS redundant,
    CASE WHEN own.code = 1 AND alt_code = 1 THEN 1
        WHEN own.code = -1 OR alt_code = -1 THEN -1 ELSE 0 END AS overall_action
FROM first_requests own
LEFT JOIN first_requests mirror ON mirror.session = own.session AND mirror.round = own.round
    AND mirror.pid = own.nid AND mirror.nid = own.pid
