-- uses: filter_sensor_ids
SELECT sensor_id, location_id, pollutant_type, unit, fetched_at
FROM filter_sensor_ids
WHERE pollutant_type IN ('pm25', 'pm10')
QUALIFY row_number() OVER (
    PARTITION BY sensor_id ORDER BY fetched_at DESC, response_id DESC, position DESC) = 1
