WITH spellings AS (
    SELECT city, lower(trim(city, ' ')) AS folded, count(*) AS row_count
    FROM (SELECT city FROM station_readings UNION ALL SELECT city FROM device_readings)
    WHERE city IS NOT NULL
    GROUP BY city
)
SELECT city,
       CASE WHEN folded <> ''
            THEN first(city) OVER (PARTITION BY folded ORDER BY row_count DESC, city)
       END AS canonical_city,
       row_count
FROM spellings
