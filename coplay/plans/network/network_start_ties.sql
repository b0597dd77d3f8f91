-- One row per Connected event of the network game.
SELECT session, least(player1, player2) AS u, greatest(player1, player2) AS v
FROM typed_events
WHERE folder = 'Cycle1-Experiment1' AND event = 'Connected' AND player1 <> player2
