WITH sessions AS (
    SELECT DISTINCT folder, experiment, session FROM typed_events
    WHERE folder IN ('Cycle1-Experiment1', 'Cycle1-Experiment2', 'Cycle1-Experiment3')
), settings AS (
    SELECT experiment, session,
        max(number) FILTER (experiment = 1 AND event = 'initParameters' AND name = 'k') AS k,
        max(number) FILTER (experiment = 2 AND name = 'M') AS m,
        max(number) FILTER (experiment = 2 AND name = 'sameGroupConnectivity') AS same_connectivity,
        max(number) FILTER (experiment = 2 AND name = 'diffGroupConnectivity') AS diff_connectivity
    FROM sessions LEFT JOIN log_fields USING (folder, experiment, session)
    GROUP BY experiment, session
)
SELECT *,
    CASE WHEN experiment = 3 THEN 'Coloring'
        WHEN experiment = 1 AND (k = 1 OR contains(session, 'random')) THEN 'Random'
        WHEN k = 0 THEN 'Static' WHEN k = 0.1 THEN 'Viscous' WHEN k = 0.3 THEN 'Fluid'
        WHEN m IN (2, 4) AND same_connectivity > diff_connectivity THEN 'Biased-' || m::INTEGER
        WHEN m IN (2, 4) AND same_connectivity = diff_connectivity THEN 'Unbiased-' || m::INTEGER
        ELSE 'Other' END AS condition,
    (condition = 'Fluid')::INTEGER AS fluid_dummy,
    (condition LIKE 'Biased-_')::INTEGER AS biased,
    (condition LIKE '%-4')::INTEGER AS identities
FROM settings
