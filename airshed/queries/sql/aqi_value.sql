-- uses: classified_readings
SELECT device_id, recorded_at, pm25, aqi_value FROM classified_readings
