-- uses: usable_station_readings
WITH pairs AS (
    SELECT location_id, recorded_at,
           last(pollutant_value ORDER BY loaded_at, pollutant_value)
               FILTER (pollutant_type = 'pm25') AS pm25,
           last(pollutant_value ORDER BY loaded_at, pollutant_value)
               FILTER (pollutant_type = 'pm10') AS pm10
    FROM usable_station_readings
    WHERE pollutant_type IN ('pm25', 'pm10')
    GROUP BY ALL
)
SELECT *, pm25 / nullif(pm10, 0) AS fine_share FROM pairs
