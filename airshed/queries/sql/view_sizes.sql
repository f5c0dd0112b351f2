-- uses: dashboard_kpis, city_livability_chart, aqi_trend_10min, alert_feed, map_markers
SELECT *, TIMESTAMPTZ '2024-01-31 00:00:00+00' AS as_of
FROM (
    SELECT 'dashboard_kpis' AS view_name, count(*) AS row_count FROM dashboard_kpis
    UNION ALL SELECT 'city_livability_chart', count(*) FROM city_livability_chart
    UNION ALL SELECT 'aqi_trend_10min', count(*) FROM aqi_trend_10min
    UNION ALL SELECT 'alert_feed', count(*) FROM alert_feed
    UNION ALL SELECT 'map_markers', count(*) FROM map_markers
)
