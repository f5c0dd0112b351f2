-- uses: city_days, aqi_bands
WITH in_time AS (
    SELECT DISTINCT location_id, station_name, country_code, unit, city, recorded_at,
           CASE WHEN isfinite(pollutant_value) THEN pollutant_value END AS pm25,
           [CASE WHEN isfinite(n) THEN n END FOR n IN [latitude, longitude]] AS numbers
    FROM station_readings
    WHERE pollutant_type = 'pm25'
      AND (loaded_at AT TIME ZONE 'UTC')::DATE <= (recorded_at AT TIME ZONE 'UTC')::DATE
    UNION ALL BY NAME
    SELECT DISTINCT device_id, city, recorded_at, CASE WHEN isfinite(pm25) THEN pm25 END AS pm25,
           [CASE WHEN isfinite(n) THEN n END FOR n IN [latitude, longitude, co2_ppm]] AS numbers
    FROM device_readings
    WHERE (received_at AT TIME ZONE 'UTC')::DATE <= (recorded_at AT TIME ZONE 'UTC')::DATE
), classified AS (
    SELECT city, (recorded_at AT TIME ZONE 'UTC')::DATE AS report_date, risk, low,
           printf('%.2f', slope * (pm25 - low) + index_low)::DOUBLE AS aqi_value,
           count(risk) OVER (PARTITION BY city, report_date, risk) AS frequency
    FROM in_time LEFT JOIN aqi_bands ON pm25 BETWEEN low AND high
), first_days AS (
    SELECT city, report_date, count(*) AS readings, avg(aqi_value) AS avg_aqi,
           coalesce(last(risk ORDER BY frequency, low), 'UNKNOWN') AS risk
    FROM classified
    GROUP BY ALL
)
SELECT days.city, days.report_date, coalesce(readings, 0) AS first_count,
       reading_count AS final_count, first_days.avg_aqi AS first_avg_aqi,
       days.avg_aqi AS final_avg_aqi, risk AS first_risk, dominant_risk AS final_risk
FROM city_days days
LEFT JOIN first_days
    ON first_days.city IS NOT DISTINCT FROM days.city AND first_days.report_date = days.report_date
WHERE readings IS DISTINCT FROM reading_count
