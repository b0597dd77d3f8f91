WITH master AS (
    SELECT *, coalesce(pid IN (SELECT pid FROM session_starts WHERE contains(folder, 'Cycle1')), false)
        AS played
    FROM contacts WHERE file_name = 'master.csv'
)
SELECT 'email' AS channel, external_data_reference, email AS address FROM master WHERE NOT played
UNION ALL
SELECT 'sms', external_data_reference, sms_number
FROM contacts ANTI JOIN (SELECT * FROM master WHERE played) USING (external_data_reference)
WHERE file_name = 'sms.csv'
