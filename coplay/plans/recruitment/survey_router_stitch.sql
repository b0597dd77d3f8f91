SELECT response_id, external_data_reference, nullif(recipient_first_name, '') AS first_name,
    nullif(recipient_last_name, '') AS last_name, nullif(recipient_email, '') AS email,
    nullif(router_url, '') AS router_url
FROM intake_survey JOIN router_links ON external_data_reference = employee_key_value
WHERE external_data_reference <> ''
