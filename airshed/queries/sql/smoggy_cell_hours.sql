-- uses: dated_silver
SELECT hour, floor(latitude * 8)::INTEGER AS cell_y, floor(longitude * 8)::INTEGER AS cell_x,
       max(aqi_value) AS peak_aqi
FROM dated_silver
WHERE is_placed AND aqi_value IS NOT NULL
GROUP BY ALL
HAVING 2 * count(*) FILTER (aqi_value > 200) > count(*)
