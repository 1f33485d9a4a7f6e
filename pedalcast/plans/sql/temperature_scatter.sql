SELECT system_code, hour, season, temp, total_rentals FROM master
