-- Both cooperation tables under common column names.
SELECT 1 AS experiment, session, condition, round, pid, action AS decision, empanel_id
FROM network_cooperation_table
UNION ALL
SELECT 2, session, condition, round_num, playerid, decision0d1c, empanel_id
FROM group_cooperation_table
