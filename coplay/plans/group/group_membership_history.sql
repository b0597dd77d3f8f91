SELECT session, id, event, pid,
    CASE event WHEN 'ChooseGroup' THEN round ELSE round + 1 END AS from_round,
    group_number AS own_group
FROM group_events
SEMI JOIN (SELECT session, pid FROM group_events WHERE event = 'CooperationDecision')
    USING (session, pid)
WHERE event IN ('ChooseGroup', 'ChangeGroup') AND round IS NOT NULL
