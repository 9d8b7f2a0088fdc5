SELECT project_name, e.equipment_id, equipment_name, equipment_type,
       (((sum(utilization_pct) * 1000)::BIGINT // count(*)) * 0.001)::DECIMAL(6,2)
         AS avg_utilization_pct,
       sum(operating_hours)::DECIMAL(28,2) AS total_operating_hours,
       sum(idle_hours)::DECIMAL(28,2) AS total_idle_hours,
       sum(fuel_consumed_litres)::DECIMAL(28,2) AS fuel_consumed_litres,
       sum(maintenance_cost_myr)::DECIMAL(28,2) AS maintenance_cost_myr
FROM loaded_usage r
JOIN dim_project p ON p.project_id IS NOT DISTINCT FROM r.project_id
JOIN dim_equipment e ON e.equipment_id IS NOT DISTINCT FROM r.equipment_id
GROUP BY ALL
