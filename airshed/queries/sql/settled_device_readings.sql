SELECT device_id, recorded_at, last(pm25 ORDER BY received_at, pm25) AS pm25
FROM device_readings
WHERE recorded_at IS NOT NULL AND isfinite(pm25) AND pm25 >= 0
GROUP BY ALL
