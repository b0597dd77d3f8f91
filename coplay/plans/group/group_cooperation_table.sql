SELECT playerid, round_num, group_coop, decision0d1c, own_group, condition, session,
    (group_coop = own_group)::INTEGER AS ingroup, biased, identities, empanel_id
FROM group_decisions
JOIN (SELECT * FROM session_conditions WHERE experiment = 2) USING (session)
LEFT JOIN player_crosswalk ON pid = playerid
QUALIFY count(DISTINCT playerid) OVER (PARTITION BY session) >= 8
