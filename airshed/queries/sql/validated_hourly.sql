-- uses: settled_device_readings, stuck_devices, pm25_spikes, aqi_bands
WITH judged AS (
    SELECT 'device' AS feed, r.device_id AS monitor_id, r.recorded_at, r.pm25,
           CASE WHEN run.device_id IS NOT NULL THEN 'stuck'
                WHEN spike.device_id IS NOT NULL THEN 'spike' END AS reason
    FROM settled_device_readings r
    LEFT JOIN stuck_devices run
           ON run.device_id = r.device_id AND r.recorded_at BETWEEN started_at AND ended_at
    LEFT JOIN pm25_spikes spike
           ON spike.device_id = r.device_id AND spike.recorded_at = r.recorded_at
    UNION ALL
    SELECT 'station', location_id, recorded_at,
           last(pollutant_value ORDER BY loaded_at, pollutant_value), NULL
    FROM station_readings
    WHERE pollutant_type = 'pm25' AND recorded_at IS NOT NULL
      AND isfinite(pollutant_value) AND pollutant_value >= 0
    GROUP BY location_id, recorded_at
), hours AS (
    SELECT feed, monitor_id, to_timestamp(floor(epoch(recorded_at) / 3600) * 3600) AS hour_start,
           count(*) FILTER (reason IS NULL) AS kept_count,
           count(*) FILTER (reason = 'stuck') AS stuck_count,
           count(*) FILTER (reason = 'spike') AS spike_count,
           avg(pm25) FILTER (reason IS NULL) AS pm25
    FROM judged
    GROUP BY ALL
)
SELECT hours.*, printf('%.2f', slope * (round(pm25, 6) - low) + index_low)::DOUBLE AS aqi_value,
       coalesce(risk, 'UNKNOWN') AS health_risk
FROM hours LEFT JOIN aqi_bands ON round(pm25, 6) BETWEEN low AND high
