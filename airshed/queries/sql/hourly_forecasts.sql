-- uses: clean_device_readings
WITH issues AS (
    SELECT *, floor(epoch(recorded_at) / 3600)::BIGINT + unnest([1, 2, 3, 4, 5, 6]) AS issue
    FROM clean_device_readings
    WHERE city IS NOT NULL AND aqi_value IS NOT NULL
), points AS (
    SELECT *, (epoch_us(recorded_at) - issue * 3600000000) / 3600e6 AS x FROM issues
)
SELECT city, to_timestamp(issue * 3600) AS issued_at, count(*) AS reading_count,
       regr_intercept(aqi_value, x) AS aqi_now,
       regr_intercept(aqi_value, x) + 6 * regr_slope(aqi_value, x) AS aqi_in_6h
FROM points
GROUP BY city, issue
HAVING count(*) >= 10 AND count(DISTINCT recorded_at) >= 2
