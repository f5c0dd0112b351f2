-- uses: usable_station_readings
WITH readings AS (
    SELECT DISTINCT location_id, city, recorded_at, pollutant_value
    FROM usable_station_readings
    WHERE pollutant_type = 'pm25'
), means AS (
    SELECT city, (recorded_at AT TIME ZONE 'UTC')::DATE AS report_date, location_id,
           avg(pollutant_value) AS avg_pm25, count(*) AS reading_count
    FROM readings
    GROUP BY ALL
)
SELECT city, report_date,
       (row_number() OVER (PARTITION BY city, report_date
                           ORDER BY round(avg_pm25, 6) DESC, location_id))::INTEGER AS position,
       location_id, avg_pm25, reading_count
FROM means
QUALIFY position <= 3
