-- Cooperation decisions with the player's own group, before any session is left out.
SELECT decided.session, decided.pid AS playerid, decided.round AS round_num,
    group_number AS group_coop, cooperation AS decision0d1c, own_group
FROM group_events decided
JOIN group_round_epochs USING (session, round)
JOIN group_membership_history chosen ON chosen.session = decided.session
    AND chosen.pid = decided.pid AND chosen.from_round = epoch
WHERE decided.event = 'CooperationDecision'
