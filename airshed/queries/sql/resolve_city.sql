-- uses: scan_locations
SELECT response_id, position, city FROM scan_locations
