-- uses: classified_readings
SELECT device_id, recorded_at, category, health_risk FROM classified_readings
