-- uses: city_days
SELECT max(report_date) AS data_as_of FROM city_days
