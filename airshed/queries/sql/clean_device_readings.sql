-- uses: timely_device_readings, aqi_bands
WITH readings AS (
    SELECT DISTINCT device_id, city, recorded_at,
           CASE WHEN isfinite(pm25) THEN pm25 END AS pm25,
           CASE WHEN isfinite(co2_ppm) THEN co2_ppm END AS co2_ppm,
           CASE WHEN isfinite(latitude) THEN latitude END AS latitude,
           CASE WHEN isfinite(longitude) THEN longitude END AS longitude
    FROM timely_device_readings
)
SELECT device_id, city, recorded_at,
       printf('%.2f', slope * (pm25 - low) + index_low)::DOUBLE AS aqi_value,
       pm25, co2_ppm, coalesce(risk, 'UNKNOWN') AS health_risk, latitude, longitude
FROM readings LEFT JOIN aqi_bands ON pm25 BETWEEN low AND high
