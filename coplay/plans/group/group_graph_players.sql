SELECT group_finishers.*, count(other) AS degree
FROM group_finishers LEFT JOIN group_graph_arcs USING (session, pid)
GROUP BY ALL
