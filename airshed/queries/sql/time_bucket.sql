SELECT device_id, recorded_at, to_timestamp(floor(epoch(recorded_at) / 600) * 600) AS time_bucket
FROM device_readings
