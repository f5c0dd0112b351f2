-- uses: settled_device_readings
WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY recorded_at)
              - row_number() OVER (PARTITION BY device_id, pm25 ORDER BY recorded_at) AS run
    FROM settled_device_readings
)
SELECT device_id, min(recorded_at) AS started_at, max(recorded_at) AS ended_at, pm25,
       count(*) AS reading_count
FROM runs
GROUP BY device_id, pm25, run
HAVING count(*) >= 6
