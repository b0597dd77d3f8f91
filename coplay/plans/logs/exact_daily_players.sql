-- The true counts that approx_daily_players estimates.
SELECT folder, coalesce(day, 'All') AS day, count(*) AS logins, count(DISTINCT client_id) AS players,
    count(DISTINCT ip_address) AS addresses
FROM (SELECT *, ts::DATE::VARCHAR AS day FROM typed_events)
WHERE event = 'clientLogIn' AND client_id IS NOT NULL AND ts IS NOT NULL
GROUP BY folder, ROLLUP (day)
