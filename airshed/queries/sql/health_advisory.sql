-- uses: city_days
SELECT city, report_date, dominant_risk, health_advisory FROM city_days
