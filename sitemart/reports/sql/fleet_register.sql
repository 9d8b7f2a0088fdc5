SELECT equipment_id, usage_date AS last_used_on, project_id AS last_project_id,
       (sum(operating_hours) OVER machine)::DECIMAL(28,2) AS operating_hours,
       (sum(maintenance_cost_myr) OVER machine)::DECIMAL(28,2) AS maintenance_cost_myr
FROM loaded_usage
WINDOW machine AS (PARTITION BY equipment_id)
QUALIFY row_number() OVER (machine ORDER BY usage_date DESC, src_order DESC) = 1
