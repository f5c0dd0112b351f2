-- uses: station_catalog, station_distances
WITH RECURSIVE reached(origin, location_id) AS (
    SELECT location_id, location_id FROM station_catalog
    UNION
    SELECT origin, other_id
    FROM reached JOIN station_distances USING (location_id)
    WHERE distance_km <= 0.5
)
SELECT origin AS location_id, min(location_id) AS site_id, count(*) AS site_size
FROM reached
GROUP BY origin
