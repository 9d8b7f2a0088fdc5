SELECT row_number() OVER (ORDER BY src_order) AS usage_key,
       project_key, equipment_key, date_key, operating_hours, idle_hours, available_hours,
       utilization_pct, fuel_consumed_litres, maintenance_cost_myr
FROM loaded_usage r
LEFT JOIN dim_project p ON p.project_id IS NOT DISTINCT FROM r.project_id
LEFT JOIN dim_equipment e ON e.equipment_id IS NOT DISTINCT FROM r.equipment_id
