SELECT * EXCLUDE (loaded_at) FROM station_readings
