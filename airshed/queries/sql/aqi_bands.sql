-- The PM2.5 breakpoints, index ranges, categories and health risks.
SELECT low::DOUBLE AS low, high::DOUBLE AS high, index_low, category, risk,
       (index_high - index_low) / (high::DOUBLE - low::DOUBLE) AS slope
FROM (VALUES
    (0.0, 12.0, 0, 50, 'GOOD', 'LOW'),
    (12.1, 35.4, 51, 100, 'MODERATE', 'LOW'),
    (35.5, 55.4, 101, 150, 'UNHEALTHY FOR SENSITIVE', 'MEDIUM'),
    (55.5, 150.4, 151, 200, 'UNHEALTHY', 'HIGH'),
    (150.5, 250.4, 201, 300, 'VERY UNHEALTHY', 'HIGH'),
    (250.5, 500.4, 301, 500, 'HAZARDOUS', 'CRITICAL')
) AS bands(low, high, index_low, index_high, category, risk)
