-- uses: city_days
SELECT coalesce(sum(reading_count), 0)::BIGINT AS total_readings FROM city_days
