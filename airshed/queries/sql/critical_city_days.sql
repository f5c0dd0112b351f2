-- uses: city_days
SELECT city, report_date, avg_aqi, max_aqi, avg_pm25, reading_count
FROM city_days
WHERE dominant_risk = 'CRITICAL'
