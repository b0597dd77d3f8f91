SELECT session, u, v, count(*) AS copies, min(id) AS first_id
FROM group_tie_events made
WHERE event = 'Connected' AND NOT EXISTS (
    SELECT 1 FROM group_tie_events cut
    WHERE cut.event = 'Disconnected' AND cut.session = made.session
        AND cut.u = made.u AND cut.v = made.v AND cut.id >= made.id)
GROUP BY ALL
