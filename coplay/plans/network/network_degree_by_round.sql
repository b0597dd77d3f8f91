WITH RECURSIVE ends AS (
    SELECT session, max(round) + 1 AS last_round FROM rewiring_resolution GROUP BY session
), tie_ends AS (
    SELECT session, unnest([u, v]) AS pid, unnest([v, u]) AS other FROM network_start_ties
), changes AS (
    SELECT session, round, pid, sum(overall_action) AS change
    FROM (SELECT session, round, overall_action, unnest([pid, nid]) AS pid FROM rewiring_resolution)
    GROUP BY ALL
), restarts AS (
    SELECT session, pid, round, true AS restart
    FROM (SELECT session, pid, drop_round AS round FROM network_dropouts)
    SEMI JOIN dropout_tie_losses USING (session, round)
), replay AS (
    SELECT session, pid, 1 AS round, count(other) AS num_neighbors
    FROM (SELECT session, pid FROM tie_ends UNION SELECT session, pid FROM changes)
    JOIN ends USING (session) LEFT JOIN tie_ends USING (session, pid)
    GROUP BY session, pid
    UNION ALL
    SELECT session, pid, round + 1,
        CASE WHEN restart THEN 0 ELSE num_neighbors + coalesce(change, 0) - coalesce(lost, 0) END
    FROM replay JOIN ends USING (session)
    LEFT JOIN changes USING (session, pid, round)
    LEFT JOIN dropout_tie_losses USING (session, pid, round)
    LEFT JOIN restarts USING (session, pid, round)
    WHERE round < last_round
), present AS (
    SELECT DISTINCT session, pid, round FROM network_decisions ANTI JOIN ends USING (session)
)
SELECT * FROM replay
UNION ALL
SELECT own.session, own.pid, own.round, count(neighbour.pid)
FROM present own LEFT JOIN tie_ends USING (session, pid)
LEFT JOIN present neighbour ON neighbour.session = own.session
    AND neighbour.pid = tie_ends.other AND neighbour.round = own.round
GROUP BY ALL
