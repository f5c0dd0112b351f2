-- uses: item_fields
SELECT subject AS location_id, pollutant_type, unit, pollutant_value, recorded_at,
       fetched_at, response_id, position
FROM item_fields
WHERE feed = 'latest'
