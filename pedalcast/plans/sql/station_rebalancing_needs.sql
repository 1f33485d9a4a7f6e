, moves AS (
    SELECT system_code, start_station_id AS station_id, started_at AS moment, -1 AS change FROM trip_table
    UNION ALL SELECT system_code, end_station_id, ended_at, 1 FROM trip_table
),
balances AS (
    SELECT *, moment::DATE AS day, sum(change) OVER (PARTITION BY system_code, station_id, moment::DATE ORDER BY moment RANGE UNBOUNDED PRECEDING) AS balance
    FROM moves WHERE station_id IS NOT NULL AND moment IS NOT NULL
)
SELECT system_code, station_id, day, count(*) FILTER (change < 0) AS departures, count(*) FILTER (change > 0) AS arrivals,
       greatest(0, -min(balance)) AS bikes_needed, greatest(0, max(balance)) AS docks_needed, sum(change) AS net_change
FROM balances GROUP BY ALL
