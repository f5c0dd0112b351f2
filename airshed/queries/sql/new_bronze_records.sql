-- uses: bronze_records
SELECT * FROM bronze_records
EXCEPT
SELECT * EXCLUDE (loaded_at) FROM station_readings
