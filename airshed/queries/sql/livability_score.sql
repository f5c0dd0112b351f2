-- uses: city_days
SELECT city, report_date, avg_aqi, livability_score FROM city_days
