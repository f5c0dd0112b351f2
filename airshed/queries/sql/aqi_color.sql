-- uses: classified_readings
SELECT device_id, recorded_at, aqi_value,
       CASE WHEN aqi_value < 50 THEN 'green' WHEN aqi_value < 100 THEN 'yellow'
            WHEN aqi_value < 200 THEN 'orange' ELSE 'red' END AS color
FROM classified_readings
