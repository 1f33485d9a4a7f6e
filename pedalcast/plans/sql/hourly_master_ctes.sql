-- Shared steps of the hourly master, written for DuckDB over the raw tables
-- (systems, trip_files, trip_records, weather_reports).  Query files append their own
-- SELECT (and optionally more CTEs, starting with a comma) after this chain.
header_items AS (
    SELECT source_file, system_code, header_names,
           unnest(header_names) AS header,
           generate_subscripts(header_names, 1) AS pos
    FROM trip_files
),
header_scores AS (
    SELECT *,
           coalesce(list_position(['starttime', 'starttime', 'startdate', 'startdate', 'startedat', 'starttime'],
                                  regexp_replace(lower(header), '[^\p{L}\p{N}]', '', 'g')), 0) AS start_rank,
           coalesce(list_position(['membertype', 'membertype', 'usertype', 'usertype', 'ridertype', 'ridertype'],
                                  regexp_replace(lower(header), '[^\p{L}\p{N}]', '', 'g')), 0) AS member_rank
    FROM header_items
),
start_pick AS (
    SELECT source_file, header AS start_column, pos::INTEGER AS start_position
    FROM (SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY start_rank, pos DESC) AS rn
          FROM header_scores WHERE start_rank > 0)
    WHERE rn = 1
),
member_pick AS (
    SELECT source_file, header AS member_column, pos::INTEGER AS member_position
    FROM (SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY member_rank, pos DESC) AS rn
          FROM header_scores WHERE member_rank > 0)
    WHERE rn = 1
),
detected AS (
    SELECT f.source_file, f.system_code, s.start_column, s.start_position, m.member_column, m.member_position
    FROM trip_files f
    LEFT JOIN start_pick s USING (source_file)
    LEFT JOIN member_pick m USING (source_file)
),
raw_lines AS (
    SELECT r.record_id, r.system_code, r.source_file, r.line_no,
           [r.f01, r.f02, r.f03, r.f04, r.f05, r.f06, r.f07, r.f08, r.f09, r.f10, r.f11, r.f12][d.start_position] AS start_text,
           [r.f01, r.f02, r.f03, r.f04, r.f05, r.f06, r.f07, r.f08, r.f09, r.f10, r.f11, r.f12][d.member_position] AS member_text
    FROM trip_records r
    LEFT JOIN detected d USING (source_file)
),
shaped_lines AS (
    SELECT *,
           trim(start_text, E' \t\r\n\f\x0B') AS t,
           CASE
               WHEN regexp_full_match(trim(start_text, E' \t\r\n\f\x0B'), '(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.\d+)?)?') THEN 'iso'
               WHEN regexp_full_match(trim(start_text, E' \t\r\n\f\x0B'), '(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})(?::(\d{2}))?') THEN 'us'
           END AS shape
    FROM raw_lines
),
part_lines AS (
    SELECT *,
           CASE shape WHEN 'iso' THEN regexp_extract_all(t, '\d+')[1] WHEN 'us' THEN regexp_extract_all(t, '\d+')[3] END::INTEGER AS py,
           CASE shape WHEN 'iso' THEN regexp_extract_all(t, '\d+')[2] WHEN 'us' THEN regexp_extract_all(t, '\d+')[1] END::INTEGER AS pmo,
           CASE shape WHEN 'iso' THEN regexp_extract_all(t, '\d+')[3] WHEN 'us' THEN regexp_extract_all(t, '\d+')[2] END::INTEGER AS pd,
           regexp_extract_all(t, '\d+')[4]::INTEGER AS ph,
           regexp_extract_all(t, '\d+')[5]::INTEGER AS pmi,
           coalesce(CASE WHEN len(regexp_extract_all(t, '\d+')) >= 6 THEN regexp_extract_all(t, '\d+')[6] END::INTEGER, 0) AS ps
    FROM shaped_lines
),
lines AS (
    SELECT record_id, system_code, source_file, line_no, start_text, member_text,
           CASE WHEN shape IS NOT NULL AND pmo BETWEEN 1 AND 12 AND ph BETWEEN 0 AND 23 AND pmi BETWEEN 0 AND 59
                     AND ps BETWEEN 0 AND 59 AND pd >= 1 THEN
               CASE WHEN pd <= day(last_day(make_date(py, pmo, 1))) THEN make_timestamp(py, pmo, pd, ph, 0, 0.0) END
           END AS hour,
           CASE
               WHEN contains(lower(member_text), 'casual') THEN 'casual'
               WHEN contains(lower(member_text), 'member') OR contains(lower(member_text), 'registered')
                    OR contains(lower(member_text), 'subscriber') THEN 'registered'
               ELSE 'other'
           END AS rider_class
    FROM part_lines
),
hourly_counts AS (
    SELECT system_code, hour,
           count(*) FILTER (WHERE rider_class = 'casual')::BIGINT AS casual_count,
           count(*) FILTER (WHERE rider_class = 'registered')::BIGINT AS registered_count
    FROM lines WHERE hour IS NOT NULL
    GROUP BY system_code, hour
),
routine_reports AS (
    SELECT station,
           CASE WHEN regexp_full_match(report_date, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}') THEN report_date END AS rd,
           regexp_replace(hourly_dry_bulb_temperature, '[^0-9.\-]', '', 'g') AS temp_k,
           regexp_replace(hourly_relative_humidity, '[^0-9.\-]', '', 'g') AS rhum_k,
           regexp_replace(hourly_wind_speed, '[^0-9.\-]', '', 'g') AS wspd_k
    FROM weather_reports
    WHERE trim(report_type, E' \t\r\n') = 'FM-15'
),
report_parts AS (
    SELECT *,
           regexp_extract_all(rd, '\d+')[1]::INTEGER AS ry, regexp_extract_all(rd, '\d+')[2]::INTEGER AS rmo,
           regexp_extract_all(rd, '\d+')[3]::INTEGER AS rdd, regexp_extract_all(rd, '\d+')[4]::INTEGER AS rh,
           regexp_extract_all(rd, '\d+')[5]::INTEGER AS rmi, regexp_extract_all(rd, '\d+')[6]::INTEGER AS rs
    FROM routine_reports
),
parsed_reports AS (
    SELECT station,
           CASE WHEN rd IS NOT NULL AND rmo BETWEEN 1 AND 12 AND rh BETWEEN 0 AND 23 AND rmi BETWEEN 0 AND 59
                     AND rs BETWEEN 0 AND 59 AND rdd >= 1 THEN
               CASE WHEN rdd <= day(last_day(make_date(ry, rmo, 1))) THEN make_timestamp(ry, rmo, rdd, rh, rmi, rs::DOUBLE) END
           END AS report_ts,
           CASE WHEN regexp_full_match(temp_k, '-?([0-9]+\.?[0-9]*|\.[0-9]+)')
                THEN (temp_k::DOUBLE - 32.0) * 5.0 / 9.0 END AS temp,
           CASE WHEN regexp_full_match(rhum_k, '-?([0-9]+\.?[0-9]*|\.[0-9]+)') THEN rhum_k::DOUBLE END AS rhum,
           CASE WHEN regexp_full_match(wspd_k, '-?([0-9]+\.?[0-9]*|\.[0-9]+)')
                THEN wspd_k::DOUBLE * 1.60934 END AS wspd
    FROM report_parts
),
observations AS (
    SELECT station, hour, temp, rhum, wspd
    FROM (SELECT *, date_trunc('hour', report_ts) AS hour,
                 row_number() OVER (PARTITION BY station, date_trunc('hour', report_ts)
                                    ORDER BY report_ts, temp NULLS FIRST, rhum NULLS FIRST, wspd NULLS FIRST) AS rn
          FROM parsed_reports WHERE report_ts IS NOT NULL)
    WHERE rn = 1
),
stations AS (
    SELECT DISTINCT weather_station AS station FROM systems
),
station_grid AS (
    SELECT g.station, g.hour, date_diff('hour', TIMESTAMP '2023-01-01 00:00:00', g.hour) AS h, o.temp, o.rhum, o.wspd
    FROM (SELECT station, unnest(generate_series(TIMESTAMP '2023-01-01 00:00:00', TIMESTAMP '2023-12-31 23:00:00', INTERVAL 1 HOUR)) AS hour
          FROM stations) g
    LEFT JOIN (SELECT * FROM observations WHERE year(hour) = 2023) o USING (station, hour)
),
station_neighbours AS (
    SELECT *,
           last_value(temp IGNORE NULLS) OVER fwd AS temp_v0, last_value(CASE WHEN temp IS NOT NULL THEN h END IGNORE NULLS) OVER fwd AS temp_h0,
           last_value(temp IGNORE NULLS) OVER bwd AS temp_v1, last_value(CASE WHEN temp IS NOT NULL THEN h END IGNORE NULLS) OVER bwd AS temp_h1,
           last_value(rhum IGNORE NULLS) OVER fwd AS rhum_v0, last_value(CASE WHEN rhum IS NOT NULL THEN h END IGNORE NULLS) OVER fwd AS rhum_h0,
           last_value(rhum IGNORE NULLS) OVER bwd AS rhum_v1, last_value(CASE WHEN rhum IS NOT NULL THEN h END IGNORE NULLS) OVER bwd AS rhum_h1,
           last_value(wspd IGNORE NULLS) OVER fwd AS wspd_v0, last_value(CASE WHEN wspd IS NOT NULL THEN h END IGNORE NULLS) OVER fwd AS wspd_h0,
           last_value(wspd IGNORE NULLS) OVER bwd AS wspd_v1, last_value(CASE WHEN wspd IS NOT NULL THEN h END IGNORE NULLS) OVER bwd AS wspd_h1
    FROM station_grid
    WINDOW fwd AS (PARTITION BY station ORDER BY hour ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           bwd AS (PARTITION BY station ORDER BY hour DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
hourly_weather AS (
    SELECT station, hour,
           CASE WHEN temp IS NOT NULL THEN temp WHEN temp_v0 IS NULL AND temp_v1 IS NULL THEN 0.0
                WHEN temp_v0 IS NULL THEN temp_v1 WHEN temp_v1 IS NULL THEN temp_v0
                ELSE temp_v0 + (temp_v1 - temp_v0) * (h - temp_h0) / (temp_h1 - temp_h0) END AS temp,
           CASE WHEN rhum IS NOT NULL THEN rhum WHEN rhum_v0 IS NULL AND rhum_v1 IS NULL THEN 0.0
                WHEN rhum_v0 IS NULL THEN rhum_v1 WHEN rhum_v1 IS NULL THEN rhum_v0
                ELSE rhum_v0 + (rhum_v1 - rhum_v0) * (h - rhum_h0) / (rhum_h1 - rhum_h0) END AS rhum,
           CASE WHEN wspd IS NOT NULL THEN wspd WHEN wspd_v0 IS NULL AND wspd_v1 IS NULL THEN 0.0
                WHEN wspd_v0 IS NULL THEN wspd_v1 WHEN wspd_v1 IS NULL THEN wspd_v0
                ELSE wspd_v0 + (wspd_v1 - wspd_v0) * (h - wspd_h0) / (wspd_h1 - wspd_h0) END AS wspd,
           greatest(
               CASE WHEN temp IS NOT NULL THEN 0 WHEN temp_v0 IS NULL AND temp_v1 IS NULL THEN 3 ELSE 1 END,
               CASE WHEN rhum IS NOT NULL THEN 0 WHEN rhum_v0 IS NULL AND rhum_v1 IS NULL THEN 3 ELSE 1 END,
               CASE WHEN wspd IS NOT NULL THEN 0 WHEN wspd_v0 IS NULL AND wspd_v1 IS NULL THEN 3 ELSE 1 END
           )::TINYINT AS weather_quality_flag,
           'noaa_lcd' AS weather_source
    FROM station_neighbours
),
holiday_years AS (
    SELECT y::INTEGER AS y FROM range(2022, 2025) t(y)
),
holiday_rules AS (
    SELECT make_date(y, 1, 1) AS d, 'fixed' AS kind, TRUE AS active FROM holiday_years
    UNION ALL SELECT make_date(y, 1, 1) + ((8 - isodow(make_date(y, 1, 1))) % 7)::INTEGER + 14, 'float', y >= 1986 FROM holiday_years
    UNION ALL SELECT make_date(y, 2, 1) + ((8 - isodow(make_date(y, 2, 1))) % 7)::INTEGER + 14, 'float', TRUE FROM holiday_years
    UNION ALL SELECT make_date(y, 5, 25) + ((8 - isodow(make_date(y, 5, 25))) % 7)::INTEGER, 'float', TRUE FROM holiday_years
    UNION ALL SELECT make_date(y, 6, 19), 'fixed', y >= 2021 FROM holiday_years
    UNION ALL SELECT make_date(y, 7, 4), 'fixed', TRUE FROM holiday_years
    UNION ALL SELECT make_date(y, 9, 1) + ((8 - isodow(make_date(y, 9, 1))) % 7)::INTEGER, 'float', TRUE FROM holiday_years
    UNION ALL SELECT make_date(y, 10, 1) + ((8 - isodow(make_date(y, 10, 1))) % 7)::INTEGER + 7, 'float', TRUE FROM holiday_years
    UNION ALL SELECT make_date(y, 11, 11), 'fixed', TRUE FROM holiday_years
    UNION ALL SELECT make_date(y, 11, 1) + ((11 - isodow(make_date(y, 11, 1))) % 7)::INTEGER + 21, 'float', TRUE FROM holiday_years
    UNION ALL SELECT make_date(y, 12, 25), 'fixed', TRUE FROM holiday_years
),
holidays AS (
    SELECT DISTINCT CASE WHEN kind = 'fixed' AND isodow(d) = 6 THEN d - 1
                         WHEN kind = 'fixed' AND isodow(d) = 7 THEN d + 1
                         ELSE d END AS holiday_date
    FROM holiday_rules WHERE active
),
master_base AS (
    SELECT s.system_code, s.hour, w.temp, w.rhum, w.wspd,
           coalesce(w.weather_quality_flag, 0)::TINYINT AS weather_quality_flag,
           coalesce(w.weather_source, 'unknown') AS weather_source,
           coalesce(c.casual_count, 0)::BIGINT AS casual_count,
           coalesce(c.registered_count, 0)::BIGINT AS registered_count,
           (c.casual_count IS NULL)::TINYINT AS is_imputed_rides,
           hour(s.hour)::SMALLINT AS hour_of_day,
           (isodow(s.hour) - 1)::SMALLINT AS day_of_week,
           month(s.hour)::SMALLINT AS month,
           'Q' || quarter(s.hour)::VARCHAR AS quarter
    FROM (SELECT system_code, weather_station,
                 unnest(generate_series(TIMESTAMP '2023-01-01 00:00:00', TIMESTAMP '2023-12-31 23:00:00', INTERVAL 1 HOUR)) AS hour
          FROM systems) s
    LEFT JOIN hourly_weather w ON w.station = s.weather_station AND w.hour = s.hour
    LEFT JOIN hourly_counts c ON c.system_code = s.system_code AND c.hour = s.hour
),
master AS (
    SELECT system_code, hour, temp, rhum, wspd, weather_quality_flag, weather_source,
           casual_count, registered_count, is_imputed_rides,
           casual_count + registered_count AS total_rentals,
           hour_of_day, day_of_week,
           (day_of_week >= 5)::TINYINT AS is_weekend,
           month,
           CASE WHEN month IN (3, 4, 5) THEN 'spring' WHEN month IN (6, 7, 8) THEN 'summer'
                WHEN month IN (9, 10, 11) THEN 'fall' ELSE 'winter' END AS season,
           CASE WHEN month IN (3, 4, 5) THEN 1 WHEN month IN (6, 7, 8) THEN 2
                WHEN month IN (9, 10, 11) THEN 3 ELSE 4 END::TINYINT AS season_code,
           CASE WHEN hour_of_day BETWEEN 6 AND 9 THEN 'morning_rush' WHEN hour_of_day BETWEEN 10 AND 15 THEN 'midday'
                WHEN hour_of_day BETWEEN 16 AND 19 THEN 'evening_rush' ELSE 'night' END AS time_of_day,
           quarter,
           (hour::DATE IN (SELECT holiday_date FROM holidays))::TINYINT AS holiday,
           (day_of_week < 5 AND hour::DATE NOT IN (SELECT holiday_date FROM holidays))::TINYINT AS workingday,
           temp + 0.33 * (rhum / 100.0 * 6.105 * exp(17.27 * temp / (237.7 + temp))) - 0.70 * wspd - 4.0 AS atemp,
           'fixed-run' AS run_generated_at
    FROM master_base
),
published AS (
    SELECT * REPLACE (is_imputed_rides = 1 AS is_imputed_rides, is_weekend = 1 AS is_weekend,
                      holiday = 1 AS holiday, workingday = 1 AS workingday)
    FROM master
),
trip_headers(name, place, header) AS (
    VALUES ('ended_at', 1, 'enddate'), ('ended_at', 2, 'stoptime'), ('ended_at', 3, 'endedat'), ('ended_at', 4, 'endtime'),
           ('duration', 1, 'duration'), ('duration', 2, 'tripduration'), ('duration', 3, 'durationsec'),
           ('start_id', 1, 'startstationnumber'), ('start_id', 2, 'fromstationid'), ('start_id', 3, 'startstationid'), ('start_id', 4, 'startstation'),
           ('start_name', 1, 'startstationname'), ('start_name', 2, 'fromstationname'), ('start_name', 3, 'startstation'),
           ('end_id', 1, 'endstationnumber'), ('end_id', 2, 'tostationid'), ('end_id', 3, 'endstationid'), ('end_id', 4, 'endstation'),
           ('end_name', 1, 'endstationname'), ('end_name', 2, 'tostationname'), ('end_name', 3, 'endstation'),
           ('bike', 1, 'bikenumber'), ('bike', 2, 'bikeid'), ('bike', 3, 'bike')
),
trip_places AS (
    SELECT source_file, name, arg_min(pos, place * 1000 - pos) AS pos
    FROM header_items JOIN trip_headers ON trip_headers.header = regexp_replace(lower(header_items.header), '[^\p{L}\p{N}]', '', 'g')
    GROUP BY ALL
),
trip_texts AS (
    SELECT record_id, name, pos, trim([f01, f02, f03, f04, f05, f06, f07, f08, f09, f10, f11, f12][pos], E' \t\r\n\f\x0B') AS text
    FROM trip_records JOIN trip_places USING (source_file)
    UNION ALL SELECT record_id, 'started_at', 0, trim(start_text, E' \t\r\n\f\x0B') FROM lines WHERE hour IS NOT NULL
),
trip_columns AS (
    SELECT record_id,
           max(text) FILTER (name = 'started_at') AS started, max(text) FILTER (name = 'ended_at') AS ended, max(text) FILTER (name = 'duration') AS duration,
           max(text) FILTER (name = 'start_id') AS start_id, max(text) FILTER (name = 'end_id') AS end_id, max(text) FILTER (name = 'bike') AS bike,
           CASE WHEN max(pos) FILTER (name = 'start_id') IS DISTINCT FROM max(pos) FILTER (name = 'start_name') THEN max(text) FILTER (name = 'start_name') END AS start_name,
           CASE WHEN max(pos) FILTER (name = 'end_id') IS DISTINCT FROM max(pos) FILTER (name = 'end_name') THEN max(text) FILTER (name = 'end_name') END AS end_name
    FROM trip_texts GROUP BY record_id
),
trip_table AS (
    SELECT record_id, system_code, source_file,
           try_strptime(regexp_replace(replace(started, 'T', ' '), '(\.\d{6})\d+$', '\1'), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M']) AS started_at,
           CASE WHEN regexp_full_match(ended, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?|\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}(:\d{2})?') THEN
               try_strptime(regexp_replace(replace(ended, 'T', ' '), '(\.\d{6})\d+$', '\1'), ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M']) END AS ended_at,
           CASE WHEN regexp_full_match(trim(replace(duration, ',', '')), '-?(\d+\.?\d*|\.\d+)') THEN replace(duration, ',', '')::DOUBLE END AS duration_seconds,
           nullif(start_id, '') AS start_station_id, nullif(start_name, '') AS start_station_name,
           nullif(end_id, '') AS end_station_id, nullif(end_name, '') AS end_station_name, nullif(bike, '') AS bike_id, rider_class
    FROM lines JOIN trip_columns USING (record_id) WHERE hour IS NOT NULL
)
