-- uses: recent_silver
SELECT DISTINCT city,
       coalesce(north, 30)::DOUBLE AS latitude, coalesce(east, 70)::DOUBLE AS longitude
FROM recent_silver
-- The latitude and longitude of the five cities that have their own spot on the map.
LEFT JOIN (VALUES
    ('Karachi', 24.8607, 67.0011),
    ('Lahore', 31.5204, 74.3587),
    ('Islamabad', 33.6844, 73.0479),
    ('Peshawar', 34.0151, 71.5249),
    ('Multan', 30.1575, 71.5249)
) AS centres(city, north, east) USING (city)
WHERE city IS NOT NULL
