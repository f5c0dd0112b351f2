-- uses: cap_history_per_sensor, sensor_catalog, station_catalog
SELECT location_id, station_name, city, 'PK' AS country_code, latitude, longitude,
       pollutant_type, pollutant_value, unit, recorded_at
FROM cap_history_per_sensor
JOIN sensor_catalog USING (sensor_id)
JOIN station_catalog USING (location_id)
