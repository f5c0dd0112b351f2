-- uses: distinct_cities
SELECT city, (row_number() OVER (ORDER BY last_seen DESC, city NULLS LAST))::INTEGER AS position,
       last_seen, reading_count, city IS NOT NULL AND reading_count >= 10 AS ready
FROM distinct_cities
