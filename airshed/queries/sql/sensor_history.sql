-- uses: scan_measurements
SELECT sensor_id, recorded_at,
       last(pollutant_value ORDER BY fetched_at, response_id, position) AS value,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
FROM scan_measurements
WHERE recorded_at IS NOT NULL
GROUP BY ALL
