-- uses: dated_silver
SELECT * FROM dated_silver WHERE city IS NOT NULL AND aqi_value IS NOT NULL
