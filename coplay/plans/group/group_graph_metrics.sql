WITH plain AS (
    SELECT DISTINCT * FROM group_graph_arcs
), wedges AS (
    SELECT one.session, count(*) AS n_wedges, count(closing.pid) AS closed
    FROM plain one
    JOIN plain two ON two.session = one.session AND two.pid = one.pid AND one.other < two.other
    LEFT JOIN plain closing ON closing.session = one.session
        AND closing.pid = one.other AND closing.other = two.other
    GROUP BY ALL
), mixing AS (
    SELECT arc.session, count(*) // 2 AS n_edges,
        CASE WHEN min(one.degree) < max(one.degree) THEN corr(one.degree, two.degree) END
            AS assortativity
    FROM group_graph_arcs arc
    JOIN group_graph_players one ON one.session = arc.session AND one.pid = arc.pid
    JOIN group_graph_players two ON two.session = arc.session AND two.pid = arc.other
    GROUP BY arc.session
)
SELECT session, n_vertices, n_edges, 2 * n_edges / (n_vertices * (n_vertices - 1)) AS edge_density,
    1::DOUBLE AS reciprocity, coalesce(closed, 0) // 3 AS n_triangles,
    closed / n_wedges AS transitivity, assortativity
FROM (SELECT session, count(*) AS n_vertices FROM group_graph_players GROUP BY ALL)
JOIN mixing USING (session) LEFT JOIN wedges USING (session)
