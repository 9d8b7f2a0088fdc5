SELECT fact_name, date_key // 100 AS month_key,
       count(*) AS row_count,
       count(DISTINCT project_key) AS project_count,
       min(date_key) AS min_date_key,
       max(date_key) AS max_date_key,
       sum(own_key)::DECIMAL(38,0) AS own_key_sum
FROM (
  SELECT 'fact_project_progress' AS fact_name, progress_key AS own_key, project_key, date_key
  FROM fact_project_progress
  UNION ALL
  SELECT 'fact_project_costs', cost_key, project_key, date_key FROM fact_project_costs
  UNION ALL
  SELECT 'fact_equipment_usage', usage_key, project_key, date_key FROM fact_equipment_usage
  UNION ALL
  SELECT 'fact_safety_incidents', incident_key, project_key, date_key FROM fact_safety_incidents
)
GROUP BY ALL
