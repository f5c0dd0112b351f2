-- uses: dated_silver
WITH hourly AS (
    SELECT city, hour, avg(pm25) FILTER (pm25 >= 0) AS pm25
    FROM dated_silver
    WHERE city IS NOT NULL
    GROUP BY ALL
), days AS (
    SELECT city, DATE '1970-01-01' + floor((hour + 5) / 24)::INTEGER AS day, avg(pm25) AS pm25,
           count(pm25) BETWEEN 1 AND 17 AS incomplete
    FROM hourly
    GROUP BY ALL
), compared AS (
    -- The WHO's guideline and interim targets for the daily mean.
    SELECT *,
           unnest(['who_guideline', 'who_interim_4', 'who_interim_3', 'who_interim_2',
                   'who_interim_1']) AS standard,
           unnest([15, 25, 37.5, 50, 75])::DOUBLE AS daily_limit
    FROM days
)
SELECT city, standard, daily_limit, count(pm25) AS days_measured,
       count(*) FILTER (round(pm25, 6) > daily_limit) AS days_over,
       max(day) FILTER (round(pm25, 6) > daily_limit) AS last_day_over,
       count(*) FILTER (incomplete) AS incomplete_days,
       count(*) FILTER (incomplete AND round(pm25, 6) > daily_limit) AS incomplete_days_over
FROM compared
GROUP BY ALL
