SELECT * EXCLUDE (loaded_at), min(loaded_at) AS first_loaded_at, count(*) AS copies
FROM station_readings
GROUP BY ALL
