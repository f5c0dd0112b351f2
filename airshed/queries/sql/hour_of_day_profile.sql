-- uses: indexed_city_readings
SELECT city, hour((recorded_at AT TIME ZONE 'UTC') + INTERVAL 5 HOUR)::INTEGER AS local_hour,
       count(*) AS reading_count, avg(aqi_value) AS avg_aqi, median(aqi_value) AS median_aqi
FROM indexed_city_readings
GROUP BY ALL
