WITH located AS (
    SELECT *, CASE WHEN contains(external_data_reference, '_MA_') THEN 'MA'
        WHEN contains(external_data_reference, '_PH_') THEN 'PH' ELSE 'US' END AS place
    FROM respondent_master
)
SELECT coalesce(place, 'All') AS country, count(*) AS people,
    count(*) FILTER (source = 'empanelment') AS began,
    count(*) FILTER (stop_prior_to_consent = 0) AS consented,
    count(*) FILTER (completed_empanelment = 1) AS completed,
    count(*) FILTER (nbr_experiment_signups > 0) AS signed_up,
    count(*) FILTER (nbr_experiment_login > 0) AS logged_in,
    count(*) FILTER (nbr_experiment_complete > 0) AS finished,
    avg(days_with_panel) AS mean_days_with_panel
FROM located GROUP BY ROLLUP (place)
