-- uses: city_chronological
WITH fittable AS (
    SELECT city, max(ds) AS last_seen
    FROM city_chronological
    GROUP BY city
    HAVING count(*) >= 10 AND count(y) >= 3 AND count(DISTINCT ds) FILTER (y IS NOT NULL) >= 2
)
SELECT DISTINCT city, ds, false AS is_future FROM city_chronological JOIN fittable USING (city)
UNION ALL
SELECT city, last_seen + to_hours(unnest([1, 2, 3, 4, 5, 6])), true FROM fittable
