SELECT * FROM trip_table
