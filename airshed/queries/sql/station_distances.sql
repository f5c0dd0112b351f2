-- uses: station_catalog
-- The distances between stations with valid positions that are at most 25 km apart.
WITH placed AS (
    SELECT location_id, city, radians(latitude) AS north, radians(longitude) AS east
    FROM station_catalog
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
)
SELECT a.location_id, b.location_id AS other_id, b.city AS other_city,
       2 * 6371 * asin(sqrt(least(1, sin((b.north - a.north) / 2) ** 2
           + cos(a.north) * cos(b.north) * sin((b.east - a.east) / 2) ** 2))) AS distance_km
FROM placed a JOIN placed b ON b.north BETWEEN a.north - 26 / 6371 AND a.north + 26 / 6371
WHERE distance_km <= 25
