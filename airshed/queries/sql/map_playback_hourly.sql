-- uses: dated_silver
WITH frames AS (
    SELECT *, to_timestamp(unnest(range(hour, hour + 8)) * 3600) AS frame_at
    FROM dated_silver
    WHERE city IS NOT NULL
)
SELECT city, frame_at, recorded_at, aqi_value, health_risk,
       CASE WHEN aqi_value < 50 THEN 'green' WHEN aqi_value < 100 THEN 'yellow'
            WHEN aqi_value < 200 THEN 'orange' ELSE 'red' END AS color
FROM frames
WHERE recorded_at BETWEEN frame_at - INTERVAL 6 HOUR AND frame_at
QUALIFY row_number() OVER (
    PARTITION BY city, frame_at ORDER BY recorded_at DESC, aqi_value DESC) = 1
