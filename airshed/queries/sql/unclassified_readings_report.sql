-- uses: silver
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY city) AS city_rows FROM silver)
SELECT city,
       CASE WHEN pm25 IS NULL THEN 'missing' WHEN pm25 < 0 THEN 'negative'
            WHEN pm25 > 500.4 THEN 'above_scale' ELSE 'between_bands' END AS reason,
       count(*) AS reading_count, count(*) / max(city_rows) * 100 AS pct_of_city
FROM sized
WHERE aqi_value IS NULL
GROUP BY ALL
