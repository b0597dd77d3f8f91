-- Every copy of every edge between two finishers, in both directions.
SELECT session, unnest([u, v]) AS pid, unnest([v, u]) AS other
FROM (
    SELECT edge.session, u, v, unnest(range(copies))
    FROM group_final_edges edge
    JOIN group_finishers one ON one.session = edge.session AND one.pid = u
    JOIN group_finishers two ON two.session = edge.session AND two.pid = v
)
