SELECT project_id, usage_date - (isodow(usage_date) - 1)::INTEGER AS week_start,
       count(*) AS usage_rows,
       count(DISTINCT equipment_id) AS machine_count,
       sum(operating_hours)::DECIMAL(28,2) AS operating_hours,
       sum(idle_hours)::DECIMAL(28,2) AS idle_hours,
       sum(fuel_consumed_litres)::DECIMAL(28,2) AS fuel_consumed_litres
FROM loaded_usage
GROUP BY ALL
