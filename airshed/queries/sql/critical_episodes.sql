-- uses: indexed_city_readings
WITH hours AS (
    SELECT city, hour, count(*) AS readings, max(aqi_value) AS peak,
           hour - row_number() OVER (PARTITION BY city ORDER BY hour) AS episode
    FROM indexed_city_readings
    GROUP BY city, hour
    HAVING 2 * count(*) FILTER (health_risk = 'CRITICAL') > count(*)
)
SELECT city, to_timestamp(min(hour) * 3600) AS started_at,
       to_timestamp((max(hour) + 1) * 3600) AS ended_at, count(*)::INTEGER AS hours,
       sum(readings)::BIGINT AS reading_count, max(peak) AS peak_aqi
FROM hours
GROUP BY city, episode
