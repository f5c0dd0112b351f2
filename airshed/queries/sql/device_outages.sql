-- uses: timely_device_readings
SELECT device_id, recorded_at AS silent_from,
       lead(recorded_at) OVER (PARTITION BY device_id ORDER BY recorded_at) AS resumed_at
FROM timely_device_readings
QUALIFY coalesce(resumed_at, TIMESTAMPTZ '2024-01-31 00:00:00+00') > silent_from + INTERVAL 2 HOUR
