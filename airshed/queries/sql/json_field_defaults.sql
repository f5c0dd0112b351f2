-- uses: scan_locations
SELECT response_id, position, station_name FROM scan_locations
