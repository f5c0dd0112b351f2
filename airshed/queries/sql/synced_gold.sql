-- uses: city_days, recent_silver
-- A city-day was written by the second sync if one of its readings first arrived after the first.
WITH first_arrivals AS (
    SELECT city, recorded_at, min(loaded_at) AS arrived_at
    FROM station_readings
    WHERE pollutant_type = 'pm25'
    GROUP BY location_id, station_name, country_code, unit, city, recorded_at,
             CASE WHEN isfinite(pollutant_value) THEN pollutant_value END,
             CASE WHEN isfinite(latitude) THEN latitude END,
             CASE WHEN isfinite(longitude) THEN longitude END
    UNION ALL
    SELECT city, recorded_at, min(received_at)
    FROM device_readings
    GROUP BY device_id, city, recorded_at,
             CASE WHEN isfinite(pm25) THEN pm25 END,
             CASE WHEN isfinite(co2_ppm) THEN co2_ppm END,
             CASE WHEN isfinite(latitude) THEN latitude END,
             CASE WHEN isfinite(longitude) THEN longitude END
)
SELECT days.*,
       (SELECT CASE WHEN max(arrived_at) < TIMESTAMPTZ '2024-01-30 00:00:00+00'
                    THEN TIMESTAMPTZ '2024-01-30 00:00:00+00'
                    ELSE TIMESTAMPTZ '2024-01-31 00:00:00+00' END
        FROM first_arrivals a
        WHERE a.city IS NOT DISTINCT FROM days.city
          AND DATE '1970-01-01' + floor(epoch(a.recorded_at) / 86400)::INTEGER = report_date
       ) AS created_at,
       (SELECT count(*)
        FROM recent_silver r
        WHERE r.city IS NOT DISTINCT FROM days.city
          AND DATE '1970-01-01' + floor(epoch(r.recorded_at) / 86400)::INTEGER = report_date
       ) AS recent_count
FROM city_days days
