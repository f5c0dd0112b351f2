-- uses: dated_silver
SELECT city, report_date,
       count(*) FILTER (health_risk = 'LOW') AS low_count,
       count(*) FILTER (health_risk = 'MEDIUM') AS medium_count,
       count(*) FILTER (health_risk = 'HIGH') AS high_count,
       count(*) FILTER (health_risk = 'CRITICAL') AS critical_count,
       count(*) FILTER (health_risk = 'UNKNOWN') AS unknown_count,
       critical_count / count(*) * 100 AS pct_critical
FROM dated_silver
GROUP BY city, report_date
