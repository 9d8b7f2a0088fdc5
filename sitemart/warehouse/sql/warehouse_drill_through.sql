WITH facts AS (
  SELECT 'fact_project_progress' AS fact_name, progress_key AS own_key, project_key, date_key,
         actual_progress_pct::DECIMAL(18,2) AS measure, NULL AS material_key, NULL AS reportable
  FROM fact_project_progress
  UNION ALL
  SELECT 'fact_project_costs', cost_key, project_key, date_key, actual_cost_myr, material_key, NULL
  FROM fact_project_costs
  UNION ALL
  SELECT 'fact_equipment_usage', usage_key, project_key, date_key, operating_hours, NULL, NULL
  FROM fact_equipment_usage
  UNION ALL
  SELECT 'fact_safety_incidents', incident_key, project_key, date_key, medical_cost_myr, NULL,
         reportable
  FROM fact_safety_incidents
), matched AS (
  SELECT *, date_key BETWEEN 20250315 AND 20250414 AS in_period,
         project_key IN (SELECT project_key FROM dim_project WHERE project_id = 'PJ1') AS of_project,
         material_key IN (SELECT material_key FROM dim_material WHERE material_id = 'MT01')
           AS of_material
  FROM facts
)
SELECT * FROM (
  SELECT unnest([if(in_period, 'period', NULL), if(of_project, 'project', NULL),
                 if(of_material, 'material', NULL),
                 if(in_period AND reportable, 'reportable', NULL)]) AS filter_name,
         fact_name, own_key, project_key, date_key, measure
  FROM matched
)
WHERE filter_name IS NOT NULL
