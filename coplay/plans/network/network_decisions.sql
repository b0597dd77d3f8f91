WITH decisions AS (
    SELECT session, id, round, pid, (action = 'cooperate')::INTEGER AS action
    FROM typed_events
    WHERE folder = 'Cycle1-Experiment1' AND event = 'cooperationEvent'
        AND pid IS NOT NULL AND round IS NOT NULL AND action IS NOT NULL
)
SELECT *, count(*) OVER (PARTITION BY session, round) AS group_size,
    (SELECT CASE WHEN count(*) = 1 THEN max(earlier.action) END FROM decisions earlier
     WHERE earlier.session = own.session AND earlier.pid = own.pid
        AND earlier.round = own.round - 1) AS previous_decision
FROM decisions own
