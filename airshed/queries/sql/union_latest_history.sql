-- uses: join_latest_locations, join_history_sensors
SELECT 'latest' AS feed, * FROM join_latest_locations
UNION ALL
SELECT 'measurements', * FROM join_history_sensors
