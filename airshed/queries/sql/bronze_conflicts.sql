SELECT location_id, pollutant_type, recorded_at, count(DISTINCT pollutant_value) AS value_count,
       min(pollutant_value) AS min_value, max(pollutant_value) AS max_value,
       last(pollutant_value ORDER BY loaded_at, pollutant_value) AS newest_value
FROM station_readings
WHERE recorded_at IS NOT NULL AND isfinite(pollutant_value)
GROUP BY ALL
HAVING value_count >= 2
