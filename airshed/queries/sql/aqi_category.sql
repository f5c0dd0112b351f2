-- uses: classified_readings
SELECT device_id, recorded_at, pm25, category FROM classified_readings
