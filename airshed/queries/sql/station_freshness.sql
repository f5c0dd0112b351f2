-- uses: usable_station_readings
WITH series AS (
    SELECT location_id, pollutant_type, max(loaded_at) AS last_loaded_at
    FROM station_readings
    GROUP BY ALL
), last_readings AS (
    SELECT location_id, pollutant_type, max(recorded_at) AS last_reading_at,
           last(pollutant_value ORDER BY recorded_at, loaded_at, pollutant_value) AS last_value
    FROM usable_station_readings
    GROUP BY ALL
)
SELECT *, CASE WHEN last_reading_at >= TIMESTAMPTZ '2024-01-30 18:00:00+00' THEN 'live'
               WHEN last_reading_at IS NULL THEN 'no_data' ELSE 'stale' END AS status
FROM series LEFT JOIN last_readings USING (location_id, pollutant_type)
