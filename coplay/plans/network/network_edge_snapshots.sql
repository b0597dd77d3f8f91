WITH RECURSIVE ends AS (
    SELECT session, max(round) AS last_rewiring FROM first_requests GROUP BY session
), requests AS (
    SELECT session, least(pid, nid) AS u, greatest(pid, nid) AS v, round - 1 AS round,
        list(code ORDER BY id) AS codes,
        list_position(list(action ORDER BY id), 'makeConnection') AS made_at
    FROM first_requests GROUP BY 1, 2, 3, 4
), replay AS (
    SELECT session, u, v, 0 AS round, bool_or(at_start) AS tied
    FROM (
        SELECT session, u, v, true AS at_start FROM network_start_ties
        UNION ALL SELECT session, u, v, false FROM requests
    ) JOIN ends USING (session)
    GROUP BY session, u, v
    UNION ALL
    SELECT session, u, v, round + 1,
        CASE WHEN codes IS NULL THEN tied
            WHEN tied THEN list_sum(codes) >= 0
            WHEN made_at IS NOT NULL THEN list_sum(codes[made_at:]) >= 0
            ELSE false END
    FROM replay JOIN ends USING (session) LEFT JOIN requests USING (session, u, v, round)
    WHERE round < last_rewiring
)
SELECT session, u, v, min(round) AS first_round, max(round) AS last_round
FROM (
    SELECT *, round - row_number() OVER (PARTITION BY session, u, v ORDER BY round) AS run
    FROM replay WHERE tied
)
GROUP BY session, u, v, run
