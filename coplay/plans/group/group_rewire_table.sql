SELECT pid AS playerid, changed.group_number AS own_group, round AS round_num,
    decided.group_number AS group_connect, decided.decision AS connect, condition, session,
    (changed.group_number = decided.group_number)::INTEGER AS ingroup, biased, identities, empanel_id
FROM group_events changed
JOIN group_events decided USING (session, pid, round)
JOIN (SELECT DISTINCT session, condition, biased, identities FROM group_cooperation_table)
    USING (session)
LEFT JOIN player_crosswalk USING (pid)
WHERE changed.event = 'ChangeGroup' AND decided.event = 'RewiringDecision'
