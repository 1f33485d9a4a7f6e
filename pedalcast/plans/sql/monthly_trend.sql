SELECT system_code, month, sum(total_rentals)::BIGINT AS total_rides,
       ((sum(total_rentals) * 20 + count(*)) // (2 * count(*)))::DOUBLE / 10.0 AS avg_hourly_rides,
       sum(casual_count)::BIGINT AS casual_rides, sum(registered_count)::BIGINT AS registered_rides
FROM published GROUP BY system_code, month
