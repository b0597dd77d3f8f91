-- Each event with every field that some job reads.
WITH events AS (
    SELECT folder, experiment, session, id, event, min(ts) AS ts
    FROM log_file_rows WHERE session IS NOT NULL GROUP BY ALL
)
SELECT folder, events.experiment, session, id, event, ts,
    count(name)::INTEGER AS n_fields,
    coalesce(list(name) FILTER (name IS NOT NULL), []) AS names,
    max(text) FILTER (name = 'pid') AS pid,
    max(text) FILTER (name = 'nid') AS nid,
    max(text) FILTER (name = 'action') AS action,
    max(text) FILTER (name = 'round') AS round_text,
    CASE WHEN round_text IS NULL THEN max(whole) FILTER (name = 'curRound' AND whole >= 1)
        ELSE max(whole) FILTER (name = 'round' AND whole >= 1) END AS round,
    max(text) FILTER (name = 'playerId1') AS player1,
    max(text) FILTER (name = 'playerId2') AS player2,
    max(text) FILTER (name = 'player') AS player,
    max(text) FILTER (name = 'clientId') AS client_id,
    max(text) FILTER (name = 'ipAddress') AS ip_address,
    max(text) FILTER (name = 'userAgent') AS user_agent,
    max(text) FILTER (name = 'step') AS step,
    max(text) FILTER (name = 'answer') AS answer,
    max(whole) FILTER (name = 'group') AS group_number,
    max(whole) FILTER (name = 'cooperation' AND whole IN (0, 1)) AS cooperation,
    max(whole) FILTER (name = 'decision' AND whole IN (0, 1)) AS decision,
    max(whole) FILTER (name = 'score') AS score,
    max(number) FILTER (name = 'roll') AS roll,
    max(number) FILTER (name = 'distanceScale') AS distance_scale,
    max(number) FILTER (name = 'overlapScale') AS overlap_scale
FROM events LEFT JOIN log_fields USING (folder, session, id, event)
GROUP BY folder, events.experiment, session, id, event, ts
