SELECT device_id, city, recorded_at, pm25, received_at,
       concat_ws(',',
           CASE WHEN replace(coalesce(city, ''), ' ', '') = '' THEN 'no_city' END,
           CASE WHEN recorded_at IS NULL THEN 'no_time' END,
           CASE WHEN recorded_at > received_at THEN 'future_time' END,
           CASE WHEN received_at > recorded_at + INTERVAL 25 HOUR THEN 'late' END,
           CASE WHEN pm25 IS NULL OR isnan(pm25) THEN 'no_pm25' END,
           CASE WHEN NOT isnan(pm25) AND (pm25 < 0 OR pm25 > 500.4) THEN 'pm25_range' END,
           CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'no_position'
                WHEN abs(latitude) > 90 OR abs(longitude) > 180 OR (latitude = 0 AND longitude = 0)
                THEN 'bad_position' END) AS problems
FROM device_readings
WHERE problems <> ''
