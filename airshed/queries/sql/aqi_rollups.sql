-- uses: dated_silver
WITH readings AS (SELECT *, date_trunc('week', report_date)::DATE AS monday FROM dated_silver)
SELECT CASE WHEN grouping(city) = 0 THEN 'city_' ELSE 'national_' END
           || CASE WHEN grouping(monday) = 0 THEN 'week'
                   WHEN grouping(report_date) = 0 THEN 'day' ELSE 'total' END AS level,
       city, coalesce(monday, report_date) AS period_start, count(*) AS reading_count,
       count(DISTINCT city) AS city_count, avg(aqi_value) AS avg_aqi, max(aqi_value) AS max_aqi
FROM readings
GROUP BY GROUPING SETS ((city, monday), (city), (report_date), (monday), ())
HAVING count(*) > 0
