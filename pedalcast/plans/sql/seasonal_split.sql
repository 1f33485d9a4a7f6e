SELECT system_code, season,
       sum(casual_count)::BIGINT AS total_casual, sum(registered_count)::BIGINT AS total_registered,
       sum(total_rentals)::BIGINT AS total_rides,
       CASE WHEN sum(total_rentals) > 0
            THEN ((sum(casual_count) * 2000 + sum(total_rentals)) // (2 * sum(total_rentals)))::DOUBLE / 10.0 END AS casual_pct,
       min(season_code)::INTEGER AS season_rank
FROM published GROUP BY system_code, season
