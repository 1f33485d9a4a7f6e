, cells AS (
    SELECT system_code, (floor(temp / 5) * 5)::DOUBLE AS temp_bin, (floor(rhum / 10) * 10)::DOUBLE AS rhum_bin,
           sum(total_rentals)::DOUBLE / count(*) AS avg_total
    FROM master GROUP BY ALL
),
cell_grid AS (
    SELECT DISTINCT a.system_code, a.temp_bin, b.rhum_bin
    FROM cells a JOIN cells b USING (system_code)
)
SELECT g.system_code, g.temp_bin, g.rhum_bin, c.avg_total
FROM cell_grid g LEFT JOIN cells c USING (system_code, temp_bin, rhum_bin)
