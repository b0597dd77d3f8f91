SELECT DISTINCT folder, session, pid, experiment, NULL::DOUBLE AS frac_q_correct
FROM typed_events
WHERE experiment = 1 AND event = 'cooperationEvent' AND round_text = 'p1' AND pid NOT LIKE 'dummy%'
UNION ALL
SELECT folder, session, pid, experiment,
    count(*) FILTER (answer IN ('randomly', 'net_total', 'leave_neighborhood', 'pay_100_gain_100')) / 4
FROM typed_events
SEMI JOIN (SELECT folder, session, pid FROM typed_events WHERE event = 'ChooseGroup')
    USING (folder, session, pid)
WHERE experiment = 2 AND event LIKE 'q%'
GROUP BY folder, session, pid, experiment
UNION ALL
SELECT DISTINCT folder, session, player, experiment, NULL
FROM typed_events WHERE experiment = 3 AND event = 'PlayerWaiting' AND player IS NOT NULL
