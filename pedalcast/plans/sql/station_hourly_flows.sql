, wanted(name, place, header) AS (
    VALUES ('end_time', 1, 'enddate'), ('end_time', 2, 'stoptime'), ('end_time', 3, 'endedat'), ('end_time', 4, 'endtime'),
           ('departure', 1, 'startstationnumber'), ('departure', 2, 'fromstationid'), ('departure', 3, 'startstationid'), ('departure', 4, 'startstation'),
           ('arrival', 1, 'endstationnumber'), ('arrival', 2, 'tostationid'), ('arrival', 3, 'endstationid'), ('arrival', 4, 'endstation')
),
found AS (
    SELECT source_file, name, arg_min(pos, place * 1000 - pos) AS pos
    FROM header_items JOIN wanted ON wanted.header = regexp_replace(lower(header_items.header), '[^\p{L}\p{N}]', '', 'g')
    GROUP BY ALL
),
texts AS (
    SELECT record_id, name, trim([f01, f02, f03, f04, f05, f06, f07, f08, f09, f10, f11, f12][pos], E' \t\r\n\f\x0B') AS text
    FROM trip_records JOIN found USING (source_file)
),
ends AS (
    SELECT record_id, try_strptime(regexp_replace(replace(text, 'T', ' '), '\.\d+$', ''), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%m/%d/%Y %H:%M:%S', '%m/%d/%Y %H:%M']) AS ended
    FROM texts WHERE name = 'end_time' AND regexp_full_match(text, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?|\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}(:\d{2})?')
),
moves AS (
    SELECT lines.system_code, texts.text AS station_id, texts.name,
           CASE texts.name WHEN 'departure' THEN lines.hour ELSE date_trunc('hour', ends.ended) END AS moved
    FROM lines JOIN texts USING (record_id) LEFT JOIN ends USING (record_id)
    WHERE lines.hour IS NOT NULL AND texts.text <> '' AND texts.name <> 'end_time'
)
SELECT system_code, station_id, moved AS hour, count(*) FILTER (name = 'departure') AS departures, count(*) FILTER (name = 'arrival') AS arrivals,
       count(*) FILTER (name = 'arrival') - count(*) FILTER (name = 'departure') AS net_flow
FROM moves WHERE moved IS NOT NULL GROUP BY ALL
