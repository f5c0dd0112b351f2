-- uses: city_days
SELECT city, report_date, dominant_risk FROM city_days
