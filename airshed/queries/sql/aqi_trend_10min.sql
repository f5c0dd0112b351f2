-- uses: recent_silver
SELECT to_timestamp(floor(epoch(recorded_at) / 600) * 600) AS time_bucket, city,
       avg(aqi_value) AS aqi_value
FROM recent_silver
WHERE city IS NOT NULL
GROUP BY ALL
