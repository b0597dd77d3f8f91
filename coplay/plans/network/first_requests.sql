-- Each player's first request about a tie in a round.
SELECT session, round, pid, nid, id, action,
    CASE action WHEN 'maintainConnection' THEN 0 WHEN 'breakConnection' THEN -1 ELSE 1 END AS code
FROM typed_events
WHERE folder = 'Cycle1-Experiment1' AND event = 'rewiringEvent'
    AND pid <> nid AND round IS NOT NULL AND action IS NOT NULL
QUALIFY id = min(id) OVER (PARTITION BY session, round, pid, nid)
