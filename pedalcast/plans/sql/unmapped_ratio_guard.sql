, file_counts AS (
    SELECT source_file,
           count(*) FILTER (WHERE rider_class = 'other')::BIGINT AS o,
           count(*)::BIGINT AS v
    FROM lines WHERE hour IS NOT NULL GROUP BY source_file
)
SELECT d.source_file AS trip_file, d.system_code, o AS other_lines, v AS valid_lines, o / v AS other_share
FROM detected d JOIN file_counts f USING (source_file)
WHERE o / v > 0.05
