-- uses: recent_silver
SELECT *
FROM recent_silver
WHERE city IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY city
    ORDER BY recorded_at DESC, aqi_value DESC, pm25 DESC, co2_ppm DESC, latitude DESC,
             longitude DESC) = 1
