-- uses: dashboard_kpis
SELECT highest_label, total_label, critical_label, as_of_label FROM dashboard_kpis
