SELECT station, hour,
       coalesce(temp, median(temp) OVER (PARTITION BY station), 0.0) AS temp,
       coalesce(rhum, median(rhum) OVER (PARTITION BY station), 0.0) AS rhum,
       coalesce(wspd, median(wspd) OVER (PARTITION BY station), 0.0) AS wspd,
       (temp IS NULL OR rhum IS NULL OR wspd IS NULL)::TINYINT AS filled_flag
FROM station_grid
