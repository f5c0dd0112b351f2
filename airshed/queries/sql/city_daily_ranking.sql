-- uses: city_days
WITH ranked AS (
    SELECT city, report_date, avg_aqi,
           (rank() OVER (PARTITION BY report_date ORDER BY round(avg_aqi, 6) DESC))::INTEGER
               AS aqi_rank
    FROM city_days
    WHERE city IS NOT NULL AND avg_aqi IS NOT NULL
)
SELECT today.*,
       max(past.aqi_rank) FILTER (past.report_date = today.report_date - 1) AS previous_rank,
       avg(past.avg_aqi) AS week_avg_aqi
FROM ranked today
JOIN ranked past
    ON past.city = today.city
    AND past.report_date BETWEEN today.report_date - 6 AND today.report_date
GROUP BY ALL
