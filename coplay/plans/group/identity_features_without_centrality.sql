-- identity_feature_table but for its last column, which takes an eigenvector.
SELECT session, id, pid, distance_scale, overlap_scale, prob_cooperate, players.score, final_group,
    av_coop, degree, edge_density, reciprocity, transitivity, assortativity, diameter
FROM group_events
JOIN group_graph_players players USING (session, pid)
JOIN group_graph_metrics USING (session)
JOIN group_graph_diameter USING (session)
WHERE event = 'DIFI' AND final_group IS NOT NULL
