-- uses: settled_device_readings
WITH surrounded AS (
    SELECT *, list_sort(list(pm25) OVER around) AS neighbours
    FROM settled_device_readings
    WINDOW around AS (
        PARTITION BY device_id ORDER BY epoch_us(recorded_at)
        RANGE BETWEEN 3600000000 PRECEDING AND 3600000000 FOLLOWING EXCLUDE CURRENT ROW)
)
SELECT device_id, recorded_at, pm25, neighbours[(len(neighbours) + 1) // 2] AS baseline,
       len(neighbours) AS neighbour_count
FROM surrounded
WHERE neighbour_count >= 2 AND pm25 > 4 * baseline
