-- uses: aqi_bands
SELECT device_id, recorded_at, pm25,
       printf('%.2f', slope * (pm25 - low) + index_low)::DOUBLE AS aqi_value,
       category, coalesce(risk, 'UNKNOWN') AS health_risk
FROM device_readings LEFT JOIN aqi_bands ON pm25 BETWEEN low AND high
