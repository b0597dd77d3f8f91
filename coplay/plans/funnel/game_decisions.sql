-- The decisions to cooperate in both games, in every folder.
SELECT folder, experiment, session, id, pid, round, date_trunc('second', ts) AS ts
FROM typed_events
WHERE event = CASE experiment WHEN 1 THEN 'cooperationEvent' WHEN 2 THEN 'CooperationDecision' END
    AND pid IS NOT NULL AND round IS NOT NULL
