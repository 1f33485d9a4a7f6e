SELECT system_code, hour_of_day,
       ((sum(total_rentals) * 20 + count(*)) // (2 * count(*)))::DOUBLE / 10.0 AS avg_total,
       ((sum(casual_count) * 20 + count(*)) // (2 * count(*)))::DOUBLE / 10.0 AS avg_casual,
       ((sum(registered_count) * 20 + count(*)) // (2 * count(*)))::DOUBLE / 10.0 AS avg_registered
FROM published GROUP BY system_code, hour_of_day
