-- uses: city_days
SELECT *, TIMESTAMPTZ '2024-01-31 00:00:00+00' AS created_at FROM city_days
