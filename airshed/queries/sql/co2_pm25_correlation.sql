-- uses: silver
SELECT city, count(*) AS pair_count,
       CASE WHEN least(count(DISTINCT pm25), count(DISTINCT co2_ppm)) >= 2
            THEN corr(co2_ppm, pm25) END AS correlation,
       CASE WHEN correlation IS NOT NULL THEN regr_slope(co2_ppm, pm25) END AS co2_per_pm25
FROM silver
WHERE city IS NOT NULL AND co2_ppm IS NOT NULL AND pm25 >= 0
GROUP BY city
