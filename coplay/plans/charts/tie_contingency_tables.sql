WITH cases AS (
    SELECT 'broken_ties' AS chart, if(state IN ('CC', 'DD'), state, 'CD/DC') AS category,
        break_tie AS outcome
    FROM network_rewire_table WHERE previouslytie = 1
    UNION ALL
    SELECT 'connections', if(ingroup = 1, 'Ingroup', 'Outgroup'), connect
    FROM group_rewire_table WHERE ingroup IS NOT NULL AND connect IS NOT NULL
), cells AS (
    SELECT *, unnest([0, 1]) AS outcome
    FROM (SELECT chart, category, count(*) AS size FROM cases GROUP BY ALL)
)
SELECT chart, category, outcome, count(cases.outcome) AS n, n / size AS share
FROM cells LEFT JOIN cases USING (chart, category, outcome)
GROUP BY chart, category, outcome, size
