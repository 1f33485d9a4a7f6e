, positioned AS (
    SELECT system_code, hour,
           (row_number() OVER (PARTITION BY system_code ORDER BY hour) - 1)::INTEGER AS position,
           floor(count(*) OVER (PARTITION BY system_code) * (1.0 - 0.2)::DOUBLE) AS cut
    FROM master
)
SELECT system_code, hour, position, CASE WHEN position < cut THEN 'train' ELSE 'test' END AS split
FROM positioned
