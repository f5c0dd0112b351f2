-- uses: timely_device_readings
WITH critical AS (
    SELECT device_id, recorded_at, count(DISTINCT pm25) AS readings, max(pm25) AS peak,
           recorded_at > INTERVAL 60 MINUTE
               + lag(recorded_at) OVER (PARTITION BY device_id ORDER BY recorded_at) AS is_apart
    FROM timely_device_readings
    WHERE pm25 BETWEEN 250.5 AND 500.4
    GROUP BY device_id, recorded_at
), numbered AS (
    SELECT *, count(*) FILTER (is_apart) OVER (PARTITION BY device_id ORDER BY recorded_at) AS alert
    FROM critical
)
SELECT device_id, min(recorded_at) AS first_at, max(recorded_at) AS last_at,
       sum(readings)::BIGINT AS reading_count, max(peak) AS peak_pm25
FROM numbered
GROUP BY device_id, alert
