SELECT DISTINCT playerid, dense_rank() OVER (ORDER BY playerid) AS code FROM group_cooperation_table
