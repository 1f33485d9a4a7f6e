SELECT system_code, count(*)::BIGINT AS row_count, 8760::BIGINT AS expected_row_count, count(*) = 8760 AS complete
FROM master GROUP BY system_code
