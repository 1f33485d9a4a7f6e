SELECT system_code,
       unnest(generate_series(TIMESTAMP '2023-01-01 00:00:00', TIMESTAMP '2023-12-31 23:00:00', INTERVAL 1 HOUR)) AS hour
FROM systems
