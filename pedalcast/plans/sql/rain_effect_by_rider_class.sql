, readings AS (
    SELECT station, date_trunc('hour', try_strptime(replace(report_date, 'T', ' '), '%Y-%m-%d %H:%M:%S')) AS hour,
           CASE WHEN trim(hourly_precipitation, E' \t\r\n\f\x0B') LIKE 'T%' THEN 0.0
                ELSE TRY_CAST(regexp_replace(hourly_precipitation, '[^0-9.\-]', '', 'g') AS DOUBLE) END AS reading
    FROM weather_reports
    WHERE trim(report_type, E' \t\r\n') = 'FM-15' AND regexp_full_match(report_date, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}')
),
judged AS (
    SELECT master.*, (SELECT max(reading) FROM readings WHERE readings.station = systems.weather_station AND readings.hour = master.hour) AS rain
    FROM master JOIN systems USING (system_code)
),
long AS (
    SELECT system_code, month, workingday, hour_of_day, rain, unnest(['casual_count', 'registered_count', 'total_rentals']) AS rider_column,
           unnest([casual_count, registered_count, total_rentals]) AS trips
    FROM judged
),
usual AS (
    SELECT system_code, month, workingday, hour_of_day, rider_column, avg(trips) AS expected FROM long WHERE rain <= 0 GROUP BY ALL
),
compared AS (
    SELECT system_code, rider_column, count(*) AS wet_hours, avg(trips) AS wet_avg, avg(expected) AS expected_avg
    FROM long JOIN usual USING (system_code, month, workingday, hour_of_day, rider_column) WHERE rain > 0 GROUP BY ALL
)
SELECT system_code, rider_column, coalesce(wet_hours, 0) AS wet_hours, wet_avg, expected_avg, CASE WHEN expected_avg > 0 THEN wet_avg / expected_avg END AS ratio
FROM (SELECT DISTINCT system_code, rider_column FROM long) LEFT JOIN compared USING (system_code, rider_column)
