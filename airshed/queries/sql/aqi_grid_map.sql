-- uses: dated_silver
WITH zoomed AS (
    SELECT *, unnest([1, 8, 64]) AS cells_per_degree
    FROM dated_silver
    WHERE aqi_value IS NOT NULL AND is_placed
)
SELECT cells_per_degree, floor(latitude * cells_per_degree)::INTEGER AS cell_y,
       floor(longitude * cells_per_degree)::INTEGER AS cell_x, report_date,
       count(*) AS reading_count, avg(aqi_value) AS avg_aqi, max(aqi_value) AS max_aqi
FROM zoomed
GROUP BY ALL
