SELECT system_code, weather_quality_flag, count(*)::BIGINT AS hours FROM master GROUP BY system_code, weather_quality_flag
