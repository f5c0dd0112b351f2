SELECT *
FROM device_readings
WHERE recorded_at BETWEEN received_at - INTERVAL 25 HOUR AND received_at + INTERVAL 25 HOUR
