SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY src_order) AS surrogate_key
FROM (
  SELECT 'fact_project_progress' AS table_name, src_order FROM loaded_progress
  UNION ALL SELECT 'fact_project_costs', src_order FROM loaded_costs
  UNION ALL SELECT 'fact_equipment_usage', src_order FROM loaded_usage
  UNION ALL SELECT 'fact_safety_incidents', src_order FROM loaded_incidents
)
