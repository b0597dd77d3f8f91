WITH counted AS (
    SELECT folder, experiment, session, condition
    FROM typed_events JOIN session_conditions USING (experiment, session)
    WHERE folder = 'Cycle1-Experiment' || experiment
    GROUP BY ALL
    HAVING experiment = 3 OR (sum(n_fields) FILTER (event = 'FinalScore') >= 8 AND (experiment = 2
        OR (condition <> 'Other' AND bool_or(event = 'cooperationEvent' AND round >= 2))))
)
SELECT experiment, coalesce(condition, 'All') AS condition, count(*) AS started,
    CASE WHEN experiment <> 3 THEN count(scored) END AS finished,
    count(DISTINCT session) AS total_experiments,
    CASE WHEN grouping(condition) = 0 THEN
        array_to_string(list_sort(list(DISTINCT split_part(session, '_', 1))), ', ')
    END AS experiment_nbrs
FROM counted JOIN session_starts USING (folder, experiment, session)
LEFT JOIN (SELECT DISTINCT folder, session, pid, 1 AS scored FROM final_scores)
    USING (folder, session, pid)
GROUP BY GROUPING SETS ((experiment, condition), (experiment))
