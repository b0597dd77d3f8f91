WITH people AS (
    SELECT external_data_reference,
        count(*) FILTER (sms_consent = 1 AND length(sms_number) IN (10, 11)) > 0 AS sms
    FROM reachable_contacts
    WHERE coalesce(loose, '') <> 'ineligible' AND external_data_reference IS NOT NULL
    GROUP BY 1
), strata AS (
    SELECT sms, count(external_data_reference) AS size
    FROM (SELECT unnest([true, false]) AS sms) LEFT JOIN people USING (sms) GROUP BY sms
)
SELECT sms, unnest(['control', 'treatment']) AS arm, unnest([size // 2, size - size // 2]) AS people
FROM strata
