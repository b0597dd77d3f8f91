-- Who logged in to which session.
SELECT DISTINCT folder, experiment, session, client_id AS pid
FROM typed_events WHERE event = 'clientLogIn' AND client_id IS NOT NULL
