-- uses: scan_sensors
SELECT * FROM scan_sensors WHERE sensor_id <> 0
