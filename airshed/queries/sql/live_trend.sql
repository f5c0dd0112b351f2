-- uses: clean_device_readings, aqi_bands
WITH of_stations AS (
    SELECT DISTINCT location_id, station_name, country_code, unit, city, recorded_at,
           CASE WHEN isfinite(pollutant_value) THEN pollutant_value END AS pm25,
           [CASE WHEN isfinite(n) THEN n END FOR n IN [latitude, longitude]] AS coordinates
    FROM station_readings
    WHERE pollutant_type = 'pm25'
      AND recorded_at BETWEEN loaded_at - INTERVAL 25 HOUR AND loaded_at + INTERVAL 25 HOUR
), readings AS (
    SELECT city, recorded_at, aqi_value FROM clean_device_readings
    UNION ALL
    SELECT city, recorded_at, printf('%.2f', slope * (pm25 - low) + index_low)::DOUBLE
    FROM of_stations LEFT JOIN aqi_bands ON pm25 BETWEEN low AND high
)
SELECT to_timestamp(floor(epoch(recorded_at) / 600) * 600) AS time_bucket, city,
       avg(aqi_value) AS aqi_value, count(*) AS reading_count
FROM readings
WHERE city IS NOT NULL
GROUP BY ALL
