-- uses: recent_silver
SELECT city, recorded_at AS ds, aqi_value AS y
FROM recent_silver
WHERE city IS NOT NULL
ORDER BY city, ds
