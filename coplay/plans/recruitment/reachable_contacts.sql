-- The master list less those who refuse contact, with both eligibility verdicts.
SELECT *
FROM (SELECT * FROM contacts WHERE file_name = 'master.csv')
LEFT JOIN invite_eligibility USING (external_data_reference)
ANTI JOIN (
    SELECT employee_key_value AS external_data_reference FROM opt_outs
    WHERE email_contact_approved = 'N' AND file_name = (SELECT max(file_name) FROM opt_outs)
) USING (external_data_reference)
WHERE contact_ok IS DISTINCT FROM 0
