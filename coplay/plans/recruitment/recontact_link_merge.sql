SELECT external_data_reference, phones.email, sms_phone_clean, router_url AS link
FROM recontact_phone_list phones JOIN contacts USING (external_data_reference)
WHERE file_name = 'recontact_links.csv'
