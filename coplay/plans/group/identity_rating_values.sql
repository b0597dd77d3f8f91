-- The ratings of players who stayed to the end of a session that has a network.
SELECT unnest(['distance_scale', 'overlap_scale']) AS variable,
    unnest([distance_scale, overlap_scale]) AS rating
FROM group_events
JOIN group_graph_players USING (session, pid)
SEMI JOIN group_graph_metrics USING (session)
WHERE event = 'DIFI' AND final_group IS NOT NULL
