-- uses: filter_pollutants, station_catalog
SELECT location_id, station_name, city, 'PK' AS country_code, latitude, longitude,
       pollutant_type, pollutant_value, unit, recorded_at
FROM filter_pollutants JOIN station_catalog USING (location_id)
