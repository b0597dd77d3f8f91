WITH starts AS (
    SELECT folder, session, ts AS started FROM typed_events
    WHERE experiment = 3 AND event = 'GameStart'
    QUALIFY id = min(id) OVER (PARTITION BY folder, session)
), finishes AS (
    SELECT folder, session, player, experiment,
        (floor(date_diff('microsecond', started, ts) / 1e6)::BIGINT % 86400 + 86400) % 86400 AS taken
    FROM typed_events JOIN starts USING (folder, session) WHERE event = 'PlayerWaiting'
), scores AS (
    SELECT folder, session, name AS pid, whole::BIGINT AS score, experiment
    FROM log_fields WHERE experiment = 1 AND event = 'FinalScore'
    UNION
    SELECT folder, session, pid, score, experiment
    FROM typed_events WHERE experiment = 2 AND event = 'FinalScore'
    UNION
    SELECT folder, session, player, CASE WHEN taken <= 300 THEN 3000 - 10 * taken ELSE 0 END, experiment
    FROM finishes WHERE taken IS NOT NULL
)
SELECT * FROM scores WHERE pid IS NOT NULL AND score IS NOT NULL
