SELECT 'station' AS feed, loaded_at AS arrived_at, recorded_at FROM station_readings
UNION ALL
SELECT 'device', received_at, recorded_at FROM device_readings
