-- Every id that a transaction row states, and whether its master lacks it.
WITH mentions AS (
  SELECT 'daily_progress' AS source_name, kept, 'project_id' AS id_column, project_id AS id
  FROM judged_progress
  UNION ALL
  SELECT 'project_costs', kept, id_column, id FROM judged_costs
  UNPIVOT INCLUDE NULLS (id FOR id_column IN (project_id, contractor_id, material_id))
  UNION ALL
  SELECT 'equipment_usage', kept, id_column, id FROM judged_usage
  UNPIVOT INCLUDE NULLS (id FOR id_column IN (project_id, equipment_id))
  UNION ALL
  SELECT 'safety_incidents', kept, id_column, id FROM judged_incidents
  UNPIVOT INCLUDE NULLS (id FOR id_column IN (project_id, site_id, contractor_id, worker_id))
), members AS (
  SELECT 'project_id' AS master, project_id AS member FROM projects
  UNION SELECT 'site_id', site_id FROM sites
  UNION SELECT 'contractor_id', contractor_id FROM contractors
  UNION SELECT 'worker_id', worker_id FROM workers
  UNION SELECT 'equipment_id', equipment_id FROM equipment
  UNION SELECT 'material_id', material_id FROM materials
)
SELECT mentions.*, master IS NULL AND NOT (id_column = 'material_id' AND id IS NULL) AS unresolved
FROM mentions LEFT JOIN members ON master = id_column AND member IS NOT DISTINCT FROM mentions.id
