WITH wishes AS (
    SELECT DISTINCT session, pid, nid FROM typed_events
    WHERE folder = 'Cycle1-Experiment1' AND event = 'rewiringEvent' AND pid <> nid AND round IS NOT NULL
        AND action NOT IN ('maintainConnection', 'breakConnection')
)
SELECT own.session, count(*) AS n_arcs, count(back.pid) / count(*) AS reciprocity
FROM wishes AS own
LEFT JOIN wishes AS back ON back.session = own.session AND back.pid = own.nid AND back.nid = own.pid
GROUP BY own.session
