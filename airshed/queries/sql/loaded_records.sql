-- uses: bronze_records
-- replaces: station_records
SELECT * EXCLUDE (loaded_at) FROM station_readings
UNION ALL
SELECT * FROM bronze_records
