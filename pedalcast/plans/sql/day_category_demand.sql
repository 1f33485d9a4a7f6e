, categories AS (
    SELECT system_code,
           CASE WHEN holiday THEN 'Holiday' WHEN workingday THEN 'Working Day' ELSE 'Weekend' END AS day_category,
           count(*)::BIGINT AS hours,
           ((sum(total_rentals) * 20 + count(*)) // (2 * count(*)))::DOUBLE / 10.0 AS avg_total,
           ((sum(casual_count) * 20 + count(*)) // (2 * count(*)))::DOUBLE / 10.0 AS avg_casual,
           ((sum(registered_count) * 20 + count(*)) // (2 * count(*)))::DOUBLE / 10.0 AS avg_registered
    FROM published GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY system_code ORDER BY avg_total DESC, day_category)::INTEGER AS category_rank
FROM categories
