-- uses: dated_silver, aqi_bands
WITH hourly AS (
    SELECT city, hour, avg(pm25) AS pm25
    FROM dated_silver
    WHERE city IS NOT NULL AND pm25 >= 0
    GROUP BY ALL
), rolled AS (
    SELECT city, to_timestamp(hour * 3600) AS hour_start,
           (count(*) OVER past_day)::INTEGER AS hours_present, avg(pm25) OVER past_day AS pm25_24h
    FROM hourly
    WINDOW past_day AS (PARTITION BY city ORDER BY hour RANGE 23 PRECEDING)
)
SELECT rolled.*,
       printf('%.2f', slope * (round(pm25_24h, 6) - low) + index_low)::DOUBLE AS aqi_value,
       coalesce(risk, 'UNKNOWN') AS health_risk
FROM rolled LEFT JOIN aqi_bands ON round(pm25_24h, 6) BETWEEN low AND high
