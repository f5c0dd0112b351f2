-- uses: city_days
SELECT coalesce(sum(reading_count) FILTER (dominant_risk = 'CRITICAL')
                / sum(reading_count) * 100, 0) AS pct_critical
FROM city_days
