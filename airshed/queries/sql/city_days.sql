-- uses: dated_silver
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY city, report_date, health_risk) AS frequency,
           list_position(['LOW', 'MEDIUM', 'HIGH', 'CRITICAL'], health_risk) AS severity
    FROM dated_silver
), days AS (
    SELECT city, report_date, avg(aqi_value::DECIMAL(18, 2))::DOUBLE AS avg_aqi,
           max(aqi_value) AS max_aqi, min(aqi_value) AS min_aqi,
           avg(pm25) AS avg_pm25, avg(co2_ppm) AS avg_co2,
           coalesce(last(health_risk ORDER BY frequency, severity)
                        FILTER (health_risk <> 'UNKNOWN'), 'UNKNOWN') AS dominant_risk,
           count(*) AS reading_count
    FROM counted
    GROUP BY ALL
)
SELECT *, 100 - avg_aqi / 5 AS livability_score,
       CASE dominant_risk
           WHEN 'LOW' THEN 'The air is acceptable. Outdoor activity is safe.'
           WHEN 'MEDIUM'
           THEN 'Children, older people and those with heart or lung disease should take it easy.'
           WHEN 'HIGH' THEN 'Everyone should cut down on time and exertion outdoors.'
           WHEN 'CRITICAL' THEN 'Stay indoors with the windows shut, and wear a respirator outside.'
           ELSE 'There are no usable readings to base advice on.' END AS health_advisory
FROM days
