WITH decided AS (
    SELECT request.session, request.round, request.pid AS playerid, request.nid AS alterid,
        overall_action,
        CASE player.action WHEN 1 THEN 'C' ELSE 'D' END AS playeraction,
        CASE other.action WHEN 1 THEN 'C' ELSE 'D' END AS alteraction,
        EXISTS (
            SELECT 1 FROM network_edge_snapshots span
            WHERE span.session = request.session AND span.u = least(request.pid, request.nid)
                AND span.v = greatest(request.pid, request.nid)
                AND request.round - 1 BETWEEN span.first_round AND span.last_round
        ) AS was_tied
    FROM rewiring_resolution request
    JOIN network_decisions player ON player.session = request.session
        AND player.round = request.round AND player.pid = request.pid
    JOIN network_decisions other ON other.session = request.session
        AND other.round = request.round AND other.pid = request.nid
    WHERE redundant = 0
        AND request.session NOT IN (SELECT session FROM session_exclusions WHERE experiment = 1)
)
SELECT session, round, playerid, alterid, was_tied::INTEGER AS previouslytie,
    ((was_tied AND overall_action <> -1) OR (NOT was_tied AND overall_action = 1))::INTEGER AS nowtie,
    playeraction, alteraction, (alteraction = 'D')::INTEGER AS other_d,
    abs(overall_action) AS action_num,
    (overall_action = -1)::INTEGER AS break_tie, (overall_action = 1)::INTEGER AS make_tie,
    playeraction || alteraction AS state,
    (state = 'CC')::INTEGER AS cc, (state = 'DD')::INTEGER AS dd,
    player.empanel_id AS player_empanel_id, other.empanel_id AS alter_empanel_id
FROM decided
LEFT JOIN player_crosswalk player ON player.pid = playerid
LEFT JOIN player_crosswalk other ON other.pid = alterid
