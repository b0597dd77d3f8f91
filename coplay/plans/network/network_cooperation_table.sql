SELECT round, pid, action, group_size, previous_decision, num_neighbors, session, condition,
    fluid_dummy, empanel_id
FROM network_decisions
JOIN network_degree_by_round USING (session, pid, round)
JOIN (SELECT * FROM session_conditions WHERE experiment = 1) USING (session)
ANTI JOIN session_exclusions USING (experiment, session)
LEFT JOIN player_crosswalk USING (pid)
