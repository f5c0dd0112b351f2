-- uses: recent_silver
SELECT (row_number() OVER (
           ORDER BY recorded_at DESC, city, aqi_value DESC, pm25 DESC, co2_ppm DESC,
                    health_risk DESC, latitude DESC, longitude DESC))::INTEGER AS position,
       *,
       CASE health_risk WHEN 'LOW' THEN 'green' WHEN 'MEDIUM' THEN 'yellow'
            WHEN 'HIGH' THEN 'orange' ELSE 'red' END AS risk_color
FROM recent_silver
QUALIFY position <= 20
