-- uses: scan_locations
SELECT location_id, station_name, city, latitude, longitude, fetched_at
FROM scan_locations
WHERE reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY location_id ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1
