-- uses: loaded_records, city_days
SELECT *, TIMESTAMPTZ '2024-02-01 00:00:00+00' AS created_at FROM city_days
