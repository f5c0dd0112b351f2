-- uses: scan_locations
WITH sightings AS (
    SELECT *, to_json([station_name, city, latitude::VARCHAR, longitude::VARCHAR]) AS attributes
    FROM scan_locations
    WHERE reason IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY location_id, fetched_at ORDER BY response_id DESC, position DESC) = 1
), changes AS (
    SELECT * FROM sightings
    QUALIFY attributes IS DISTINCT FROM
        lag(attributes) OVER (PARTITION BY location_id ORDER BY fetched_at)
)
SELECT location_id, (row_number() OVER in_time)::INTEGER AS version, station_name, city,
       latitude, longitude, fetched_at AS valid_from, lead(fetched_at) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY location_id ORDER BY fetched_at)
