WITH corrected AS (
    SELECT *, coalesce((
        SELECT min(empanelment_id) FROM staff_edits
        WHERE edit_kind = 'id_fix' AND empanelment_id <> '' AND email <> '' AND email = recipient_email
    ), external_data_reference) AS person
    FROM intake_survey
    WHERE finished = 1 AND status = 0
        AND end_date BETWEEN TIMESTAMP '2017-07-17' AND TIMESTAMP '2017-09-15'
)
SELECT response_id, person AS external_data_reference,
    CASE WHEN contains(person, '_MA_') THEN 'MA' WHEN contains(person, '_PH_') THEN 'PH'
        ELSE 'US' END AS country,
    end_date, nullif(recipient_first_name, '') AS first_name,
    nullif(recipient_email, '') AS receiver_email
FROM corrected WHERE person <> ''
