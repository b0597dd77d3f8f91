WITH kept AS (
    SELECT phone[3:] AS sms_phone_clean, min(row_id) AS row_id,
        row_number() OVER (ORDER BY min(row_id)) - 1 AS place
    FROM recontacts
    WHERE phone NOT LIKE '999%' AND phone[3:] NOT LIKE '02%' AND regexp_full_match(phone[3:], '\d{10}')
    GROUP BY 1
)
SELECT row_id, 'Unknown' AS first_name, 'Name' AS last_name,
    'fake_' || place || '@example.invalid' AS email,
    'PH_24oct2017_' || place AS external_data_reference, sms_phone_clean
FROM kept
