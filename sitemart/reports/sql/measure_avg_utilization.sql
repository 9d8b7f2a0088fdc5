SELECT ownership_type, date_trunc('month', usage_date)::DATE AS month_start,
       dayname(usage_date) IN ('Saturday', 'Sunday') AS is_weekend,
       count(*) AS usage_rows,
       avg(utilization_pct) AS avg_utilization_pct
FROM loaded_usage r JOIN dim_equipment e ON e.equipment_id IS NOT DISTINCT FROM r.equipment_id
GROUP BY ALL
