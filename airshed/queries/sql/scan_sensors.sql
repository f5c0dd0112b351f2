-- uses: item_fields
SELECT id AS sensor_id, subject AS location_id, pollutant_type, unit,
       fetched_at, response_id, position
FROM item_fields
WHERE feed = 'sensors'
