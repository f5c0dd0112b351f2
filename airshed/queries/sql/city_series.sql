-- uses: recent_silver
SELECT recorded_at AS ds, aqi_value AS y FROM recent_silver WHERE city = 'Lahore' ORDER BY ds
