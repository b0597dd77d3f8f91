-- The distribution lists with empty text as null, and the player id in each link.
SELECT file_name, nullif(external_data_reference, '') AS external_data_reference,
    nullif(first_name, '') AS first_name, nullif(email, '') AS email,
    nullif(router_url, '') AS router_url, sms_consent, nullif(sms_number, '') AS sms_number,
    nullif(string_split(router_url, '/')[-1], '') AS pid
FROM contact_lists
