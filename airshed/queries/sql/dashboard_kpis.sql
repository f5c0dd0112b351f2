-- uses: kpi_highest_aqi, kpi_total_readings, kpi_pct_critical, kpi_data_as_of
SELECT *,
       coalesce(printf('%s (%.0f)', coalesce(highest_city, 'None'), highest_avg_aqi), 'N/A')
           AS highest_label,
       format('{:,}', total_readings) AS total_label,
       CASE WHEN total_readings = 0 THEN '0%' ELSE printf('%.1f%%', pct_critical) END
           AS critical_label,
       coalesce(data_as_of::VARCHAR, 'No Data') AS as_of_label
FROM kpi_highest_aqi
POSITIONAL JOIN kpi_total_readings POSITIONAL JOIN kpi_pct_critical POSITIONAL JOIN kpi_data_as_of
