-- uses: settled_device_readings, device_nearest_station, pm25_pm10_pairs
WITH readings AS (
    SELECT device_id, recorded_at, pm25 AS device_pm25, location_id
    FROM settled_device_readings JOIN device_nearest_station USING (device_id)
    WHERE distance_km <= 1
), station_values AS (
    SELECT * FROM pm25_pm10_pairs WHERE pm25 IS NOT NULL
)
SELECT readings.*, station.recorded_at AS station_recorded_at, station.pm25 AS station_pm25
FROM readings
ASOF JOIN station_values station
    ON readings.location_id = station.location_id AND readings.recorded_at >= station.recorded_at
WHERE readings.recorded_at <= station.recorded_at + INTERVAL 60 MINUTE
