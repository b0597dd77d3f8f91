WITH changes AS (
    SELECT session, row_number() OVER (PARTITION BY session ORDER BY id) AS nth
    FROM group_events WHERE event = 'GroupChangeRoll'
    QUALIFY nth > 0 AND roll < 0.25
)
SELECT session, round, (count(*) FILTER (nth = round))::INTEGER AS change_round,
    (1 + coalesce(max(nth) FILTER (nth < round), 0))::INTEGER AS epoch
FROM (
    SELECT DISTINCT session, round FROM group_events
    WHERE event = 'CooperationDecision' AND round IS NOT NULL
) LEFT JOIN changes USING (session)
GROUP BY session, round
