WITH ends AS (
    SELECT session, max(round) AS last_round FROM network_decisions GROUP BY session
), expected AS (
    SELECT session, pid, last_round, unnest(range(2, last_round + 1)) AS round
    FROM (SELECT DISTINCT session, pid FROM network_decisions WHERE round = 1)
    JOIN ends USING (session)
), gaps AS (
    SELECT session, pid, (min(round) - 1)::INTEGER AS drop_round, last_round
    FROM expected ANTI JOIN network_decisions USING (session, pid, round)
    GROUP BY session, pid, last_round
)
SELECT *, EXISTS (
    SELECT 1 FROM network_decisions later
    WHERE later.session = gaps.session AND later.pid = gaps.pid AND later.round > gaps.drop_round
)::INTEGER AS returned
FROM gaps
