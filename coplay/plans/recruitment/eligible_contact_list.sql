SELECT external_data_reference, first_name, email, router_url, sms_consent, sms_number, signups,
    experiments
FROM reachable_contacts WHERE coalesce(strict, '') <> 'ineligible'
