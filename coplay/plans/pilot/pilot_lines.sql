-- Each line with the cells that describe a person.
SELECT file_name, line_no, kind,
    max(text) FILTER (name = 'response_id') AS response_id,
    max(text) FILTER (name = 'external_reference') AS external_reference,
    max(text) FILTER (name = 'email') AS email,
    max(text) FILTER (name = 'end_date') AS end_text,
    max(whole) FILTER (name = 'finished') AS finished,
    max(whole) FILTER (name = 'status') AS status,
    max(text) FILTER (name = 'last_name') AS last_name,
    max(text) FILTER (name = 'first_name') AS first_name,
    max(text) FILTER (name = 'name') AS full_name,
    max(text) FILTER (name = 'userid') AS userid,
    max(text) FILTER (name = 'q1') AS q1,
    max(text) FILTER (name = 'membership_start') AS membership_start
FROM pilot_named_cells GROUP BY file_name, line_no, kind
