WITH faults AS (
    SELECT folder, 'stray_file' AS rule, session FROM log_file_rows WHERE session IS NULL
    UNION ALL
    SELECT folder, 'repeated_row', session FROM log_file_rows WHERE session IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY folder, file_name, id, event, datetime, data_name, data_value) > 1
    UNION ALL
    SELECT folder, 'bad_time', session FROM log_file_rows WHERE session IS NOT NULL AND ts IS NULL
    UNION ALL
    SELECT folder, 'missing_field', session FROM typed_events
    WHERE NOT list_has_all(names, CASE
        WHEN event = 'clientLogIn' THEN ['clientId']
        WHEN event IN ('Connected', 'Disconnected') THEN ['playerId1', 'playerId2']
        WHEN event = 'cooperationEvent' THEN ['pid', 'round', 'action']
        WHEN event = 'rewiringEvent' THEN ['pid', 'round', 'action', 'nid']
        WHEN event = 'CooperationDecision' THEN ['pid', 'curRound', 'group', 'cooperation']
        ELSE [] END)
    UNION ALL
    SELECT folder, 'repeated_decision', session FROM typed_events
    WHERE event = 'cooperationEvent' AND pid IS NOT NULL AND round IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY folder, session, pid, round) > 1
), rules AS (
    SELECT folder, unnest(
        ['stray_file', 'repeated_row', 'bad_time', 'missing_field', 'repeated_decision']) AS rule
    FROM (SELECT DISTINCT folder FROM game_log)
)
SELECT folder, rule, count(faults.rule) AS violations, count(DISTINCT session) AS sessions
FROM rules LEFT JOIN faults USING (folder, rule)
GROUP BY ALL
