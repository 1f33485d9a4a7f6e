SELECT station, hour,
       coalesce(temp, temp_v0, temp_v1) AS temp,
       coalesce(rhum, rhum_v0, rhum_v1) AS rhum,
       coalesce(wspd, wspd_v0, wspd_v1) AS wspd,
       ((temp IS NULL AND coalesce(temp_v0, temp_v1) IS NOT NULL)
        OR (rhum IS NULL AND coalesce(rhum_v0, rhum_v1) IS NOT NULL)
        OR (wspd IS NULL AND coalesce(wspd_v0, wspd_v1) IS NOT NULL))::TINYINT AS filled_flag
FROM station_neighbours
