-- Every row of the ten sources with its table, record key and the ids that it refers to.
SELECT * REPLACE (coalesce(is_valid, true) AS is_valid) FROM (
  SELECT 'dim_project' AS table_name, src_order, received_at, project_id AS record_id FROM projects
  UNION ALL SELECT 'dim_site', src_order, received_at, site_id FROM sites
  UNION ALL SELECT 'dim_contractor', src_order, received_at, contractor_id FROM contractors
  UNION ALL SELECT 'dim_worker', src_order, received_at, worker_id FROM workers
  UNION ALL SELECT 'dim_equipment', src_order, received_at, equipment_id FROM equipment
  UNION ALL SELECT 'dim_material', src_order, received_at, material_id FROM materials
  UNION ALL BY NAME
  SELECT 'fact_project_progress' AS table_name, 'daily_progress' AS source_name, src_order,
         received_at, project_id AS record_id, report_date AS record_date, report_date AS own_date,
         is_valid, MAP {'dim_project': project_id} AS members
  FROM judged_progress
  UNION ALL BY NAME
  SELECT 'fact_project_costs' AS table_name, 'project_costs' AS source_name, src_order,
         received_at, cost_id AS record_id, cost_date AS own_date, is_valid,
         MAP {'dim_project': project_id, 'dim_contractor': contractor_id,
              'dim_material': material_id} AS members
  FROM judged_costs
  UNION ALL BY NAME
  SELECT 'fact_equipment_usage' AS table_name, 'equipment_usage' AS source_name, src_order,
         received_at, usage_id AS record_id, usage_date AS own_date, is_valid,
         MAP {'dim_project': project_id, 'dim_equipment': equipment_id} AS members
  FROM judged_usage
  UNION ALL BY NAME
  SELECT 'fact_safety_incidents' AS table_name, 'safety_incidents' AS source_name, src_order,
         received_at, incident_id AS record_id, incident_date AS own_date, is_valid,
         MAP {'dim_project': project_id, 'dim_site': site_id, 'dim_contractor': contractor_id,
              'dim_worker': worker_id} AS members
  FROM judged_incidents
)
