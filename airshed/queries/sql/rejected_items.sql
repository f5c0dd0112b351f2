-- uses: item_fields, history_items, sensor_catalog, station_catalog
-- The quarantine without the items' JSON text, whose formatting is free.
WITH findings AS (
    SELECT feed, response_id, position,
           CASE WHEN coalesce(json_type(item, '$.parameter'), 'NULL') = 'NULL' THEN 'no_parameter'
                WHEN coalesce(pollutant_type, '') NOT IN ('pm25', 'pm10') THEN 'other_pollutant'
                WHEN location_id IS NULL THEN 'unknown_station' END AS reason
    FROM item_fields LEFT JOIN station_catalog ON subject = location_id
    WHERE feed = 'latest'
    UNION ALL
    SELECT 'measurements', response_id, position,
           CASE WHEN sensor.location_id IS NULL THEN 'unknown_sensor'
                WHEN station.location_id IS NULL THEN 'unknown_station'
                WHEN recorded_at IS NULL THEN 'bad_time'
                WHEN NOT in_period THEN 'outside_24h'
                WHEN place > 50 THEN 'over_50' END
    FROM history_items
    LEFT JOIN sensor_catalog sensor USING (sensor_id)
    LEFT JOIN station_catalog station ON station.location_id = sensor.location_id
)
SELECT DISTINCT * FROM findings WHERE reason IS NOT NULL
