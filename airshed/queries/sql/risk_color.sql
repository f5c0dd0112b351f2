-- uses: classified_readings
SELECT device_id, recorded_at, health_risk,
       CASE health_risk WHEN 'LOW' THEN 'green' WHEN 'MEDIUM' THEN 'yellow'
            WHEN 'HIGH' THEN 'orange' ELSE 'red' END AS risk_color
FROM classified_readings
