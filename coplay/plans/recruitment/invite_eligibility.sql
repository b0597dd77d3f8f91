WITH people AS (
    SELECT employee_key_value AS person,
        (count(*) FILTER (email_contact_approved = 'N') = 0)::INTEGER AS contact_ok,
        count(*) AS times, bool_or(batch = (SELECT max(batch) FROM signups)) AS newest
    FROM signups WHERE employee_key_value <> '' GROUP BY 1
), counted AS (
    SELECT *, (
        SELECT count(*) FROM session_starts JOIN player_crosswalk USING (pid)
        WHERE empanel_id = person AND folder IN ('Cycle1-Experiment1', 'Cycle1-Experiment2')
    ) - EXISTS (
        SELECT 1 FROM staff_edits JOIN player_crosswalk ON pid = bbid
        WHERE empanel_id = person AND edit_kind = 'nonstart'
    )::INTEGER AS experiments
    FROM people
)
SELECT person AS external_data_reference, contact_ok, times AS signups, experiments,
    CASE WHEN experiments <= 1 THEN 'eligible' ELSE 'ineligible' END AS loose,
    CASE WHEN newest IS NOT TRUE THEN loose
        WHEN experiments = 0 OR (times = 1 AND experiments = 1) THEN 'eligible'
        ELSE 'ineligible' END AS strict
FROM counted
