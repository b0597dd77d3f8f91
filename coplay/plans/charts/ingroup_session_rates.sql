SELECT outcome, session, ingroup, coalesce(round_num, 0) AS round_num, condition, biased, identities,
    count(*) AS n_rows, count(chosen) AS n_known, avg(chosen) AS rate,
    CASE WHEN n_rows = n_known THEN rate END AS strict_rate
FROM (
    SELECT *, 'cooperate' AS outcome, decision0d1c AS chosen FROM group_cooperation_table
    UNION ALL BY NAME
    SELECT *, 'connect' AS outcome, connect AS chosen FROM group_rewire_table
)
WHERE ingroup IS NOT NULL
GROUP BY outcome, session, ingroup, condition, biased, identities, ROLLUP (round_num)
