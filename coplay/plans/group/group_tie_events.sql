SELECT session, id, event, least(player1, player2) AS u, greatest(player1, player2) AS v
FROM group_events WHERE event IN ('Connected', 'Disconnected') AND player1 <> player2
