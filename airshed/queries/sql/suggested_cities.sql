-- uses: station_catalog, station_distances
WITH candidates AS (
    SELECT * FROM station_distances
    WHERE other_city <> 'Unknown City' AND replace(other_city, ' ', '') <> ''
)
SELECT location_id, other_city AS suggested_city, other_id AS nearest_location_id, distance_km
FROM station_catalog LEFT JOIN candidates USING (location_id)
WHERE city = 'Unknown City'
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY distance_km, other_id) = 1
