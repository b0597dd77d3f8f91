WITH RECURSIVE sizes AS (
    SELECT session, count(DISTINCT pid) AS size FROM group_graph_arcs GROUP BY session
), walks AS (
    SELECT DISTINCT session, pid AS origin, other AS pid, 1 AS steps FROM group_graph_arcs
    UNION
    SELECT session, origin, other, steps + 1
    FROM walks JOIN group_graph_arcs USING (session, pid) JOIN sizes USING (session)
    WHERE steps + 1 < size
)
SELECT session, max(distance) AS diameter, count(*) AS connected_pairs
FROM (SELECT session, origin, pid, min(steps) AS distance FROM walks WHERE origin < pid GROUP BY ALL)
GROUP BY session
