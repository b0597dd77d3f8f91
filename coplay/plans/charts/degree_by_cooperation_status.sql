SELECT if(action = 0, 'Defector', 'Cooperator') AS status, round, count(*) AS n_rows,
    avg(num_neighbors) AS av_neighbors
FROM network_cooperation_table WHERE condition = 'Fluid' GROUP BY ALL
