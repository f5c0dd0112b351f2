WITH reported AS (
    SELECT 'device' AS kind, device_id AS id, received_at AS seen, latitude, longitude
    FROM device_readings
    UNION ALL
    SELECT 'station', location_id, loaded_at, latitude, longitude
    FROM station_readings
    WHERE pollutant_type = 'pm25'
), placed AS (
    SELECT kind, id, radians(latitude) AS north, radians(longitude) AS east
    FROM reported
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
    QUALIFY row_number() OVER (
        PARTITION BY kind, id ORDER BY seen DESC, latitude DESC, longitude DESC) = 1
), distances AS (
    SELECT a.id, b.id AS location_id,
           2 * 6371 * asin(sqrt(least(1, sin((b.north - a.north) / 2) ** 2
               + cos(a.north) * cos(b.north) * sin((b.east - a.east) / 2) ** 2))) AS distance_km
    FROM placed a JOIN placed b ON b.north BETWEEN a.north - 6 / 6371 AND a.north + 6 / 6371
    WHERE a.kind = 'device' AND b.kind = 'station' AND distance_km <= 5
)
SELECT id AS device_id, first(location_id ORDER BY distance_km, location_id) AS location_id,
       min(distance_km) AS distance_km
FROM placed LEFT JOIN distances USING (id)
WHERE kind = 'device'
GROUP BY id
