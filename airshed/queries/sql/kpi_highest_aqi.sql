-- uses: city_days
SELECT first(city ORDER BY avg_aqi DESC, report_date DESC, city NULLS LAST) AS highest_city,
       max(avg_aqi) AS highest_avg_aqi
FROM city_days
WHERE avg_aqi IS NOT NULL
