-- uses: latest_per_city, city_centres
WITH labelled AS (
    SELECT *, coalesce(printf('%.0f', aqi_value), 'nan') AS label FROM latest_per_city
)
SELECT city, recorded_at, aqi_value, health_risk, city_centres.latitude, city_centres.longitude,
       CASE WHEN aqi_value < 50 THEN 'green' WHEN aqi_value < 100 THEN 'yellow'
            WHEN aqi_value < 200 THEN 'orange' ELSE 'red' END AS color,
       '<b>' || city || '</b><br>AQI: ' || label || '<br>Risk: ' || health_risk AS popup,
       city || ' - ' || label AS tooltip
FROM labelled JOIN city_centres USING (city)
