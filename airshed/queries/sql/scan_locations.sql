-- uses: item_fields
SELECT id AS location_id,
       CASE WHEN json_exists(item, '$.name')
            THEN json_extract_string(item, '$.name') ELSE 'Unknown' END AS station_name,
       coalesce(nullif(json_extract_string(item, '$.locality'), ''),
                nullif(json_extract_string(item, '$.city'), ''), 'Unknown City') AS city,
       TRY_CAST(json_extract(item, '$.coordinates.latitude')::VARCHAR AS DOUBLE) AS latitude,
       TRY_CAST(json_extract(item, '$.coordinates.longitude')::VARCHAR AS DOUBLE) AS longitude,
       fetched_at, response_id, position,
       CASE WHEN id IS NULL THEN 'no_id'
            WHEN json_type(item, '$.coordinates') IS DISTINCT FROM 'OBJECT' THEN 'no_coordinates'
       END AS reason
FROM item_fields
WHERE feed = 'locations'
