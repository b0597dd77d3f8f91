SELECT string_split(router_url, '/')[-1] AS pid, min(employee_key_value) AS empanel_id,
    count(DISTINCT employee_key_value) AS n_people
FROM router_links WHERE pid <> '' AND employee_key_value <> '' GROUP BY pid
