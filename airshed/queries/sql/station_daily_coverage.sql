-- uses: usable_station_readings
WITH series_days AS (
    SELECT location_id, pollutant_type,
           unnest((SELECT list(DISTINCT (loaded_at AT TIME ZONE 'UTC')::DATE)
                   FROM station_readings)) AS report_date
    FROM (SELECT DISTINCT location_id, pollutant_type FROM station_readings)
), covered AS (
    SELECT DISTINCT location_id, pollutant_type,
           (recorded_at AT TIME ZONE 'UTC')::DATE AS report_date,
           hour(recorded_at AT TIME ZONE 'UTC') AS hour
    FROM usable_station_readings
), fenced AS (
    SELECT * FROM covered SEMI JOIN series_days USING (location_id, pollutant_type, report_date)
    UNION ALL
    SELECT *, unnest([-1, 24]) FROM series_days
), gaps AS (
    SELECT *, hour - 1 - lag(hour) OVER (
                  PARTITION BY location_id, pollutant_type, report_date ORDER BY hour) AS gap
    FROM fenced
)
SELECT location_id, pollutant_type, report_date, (count(*) - 2)::INTEGER AS hours_covered,
       max(gap)::INTEGER AS longest_gap_hours
FROM gaps
GROUP BY ALL
