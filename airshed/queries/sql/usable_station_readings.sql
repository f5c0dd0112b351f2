SELECT *
FROM station_readings
WHERE recorded_at IS NOT NULL AND isfinite(pollutant_value) AND pollutant_value >= 0
