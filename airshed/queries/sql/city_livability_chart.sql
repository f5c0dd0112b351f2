-- uses: city_days
SELECT city, report_date, avg_aqi, livability_score, health_advisory
FROM city_days
ORDER BY report_date DESC
