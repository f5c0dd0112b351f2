-- uses: station_records, scan_locations, filter_sensor_ids, filter_pollutants, cap_history_per_sensor
-- Each listing applies from its own time on, and the first one also to everything before it.
WITH stations AS (
    SELECT *, CASE WHEN fetched_at = min(fetched_at) OVER (PARTITION BY location_id)
                   THEN TIMESTAMPTZ '0001-01-01 00:00:00+00' ELSE fetched_at END AS valid_from
    FROM scan_locations
    WHERE reason IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY location_id, fetched_at ORDER BY response_id DESC, position DESC) = 1
), sensors AS (
    SELECT *, CASE WHEN fetched_at = min(fetched_at) OVER (PARTITION BY sensor_id)
                   THEN TIMESTAMPTZ '0001-01-01 00:00:00+00' ELSE fetched_at END AS valid_from
    FROM filter_sensor_ids
    WHERE pollutant_type IN ('pm25', 'pm10')
    QUALIFY row_number() OVER (
        PARTITION BY sensor_id, fetched_at ORDER BY response_id DESC, position DESC) = 1
), readings AS (
    SELECT location_id, pollutant_type, unit, pollutant_value, recorded_at, fetched_at
    FROM filter_pollutants
    UNION ALL
    SELECT location_id, pollutant_type, unit, pollutant_value, recorded_at, past.fetched_at
    FROM cap_history_per_sensor past
    ASOF JOIN sensors ON past.sensor_id = sensors.sensor_id AND past.fetched_at >= valid_from
)
SELECT * FROM station_records
UNION ALL
SELECT readings.location_id, station_name, city, 'PK', latitude, longitude,
       pollutant_type, pollutant_value, unit, recorded_at
FROM readings
ASOF JOIN stations
       ON readings.location_id = stations.location_id AND readings.fetched_at >= valid_from
