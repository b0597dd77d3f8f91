WITH starts AS (
    SELECT folder, session, date_trunc('second', min(ts)) AS started FROM typed_events
    WHERE CASE experiment WHEN 1 THEN event = 'initStart'
        WHEN 2 THEN event = 'StepStart' AND step = 'initStep' WHEN 3 THEN event = 'GameStart' END
    GROUP BY folder, session
)
SELECT folder, session, client_id AS pid, date_trunc('second', ts) AS login_ts, ip_address,
    CASE WHEN regexp_matches(user_agent, 'iP[ad|hone]') THEN 'iPad/iPhone'
        WHEN contains(user_agent, 'Windows') THEN 'Windows'
        WHEN contains(user_agent, 'Android') THEN 'Android'
        WHEN contains(user_agent, 'Macintosh') THEN 'Mac'
        WHEN regexp_matches(user_agent, 'X11|Linux') THEN 'Linux' ELSE 'Other' END AS device
FROM typed_events JOIN starts USING (folder, session)
WHERE event = 'clientLogIn' AND client_id IS NOT NULL AND login_ts <= started
QUALIFY row_number() OVER (PARTITION BY folder, session, client_id ORDER BY login_ts DESC, id) = 1
