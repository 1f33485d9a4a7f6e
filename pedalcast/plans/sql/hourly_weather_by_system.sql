SELECT system_code, hour, temp, rhum, wspd, weather_quality_flag, weather_source FROM master
