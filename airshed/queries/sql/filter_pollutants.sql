-- uses: scan_latest
SELECT * FROM scan_latest WHERE pollutant_type IN ('pm25', 'pm10')
