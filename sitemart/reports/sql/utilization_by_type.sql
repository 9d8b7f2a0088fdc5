SELECT equipment_type,
       count(DISTINCT equipment_key) AS machine_count,
       (((sum(utilization_pct) * 1000)::BIGINT // count(*)) * 0.001)::DECIMAL(6,2)
         AS avg_utilization_pct,
       sum(operating_hours)::DECIMAL(28,2) AS operating_hours,
       sum(idle_hours)::DECIMAL(28,2) AS idle_hours,
       sum(fuel_consumed_litres)::DECIMAL(28,2) AS fuel_consumed_litres,
       sum(maintenance_cost_myr)::DECIMAL(28,2) AS maintenance_cost_myr
FROM loaded_usage r JOIN dim_equipment e ON e.equipment_id IS NOT DISTINCT FROM r.equipment_id
GROUP BY ALL
