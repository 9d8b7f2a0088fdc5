WITH declared AS (
  SELECT fact_name, unnest(['project_key', 'date_key'] || others) AS key_column
  FROM (VALUES
    ('fact_project_progress', []),
    ('fact_project_costs', ['contractor_key', 'material_key']),
    ('fact_equipment_usage', ['equipment_key']),
    ('fact_safety_incidents', ['site_key', 'contractor_key', 'worker_key'])
  ) facts(fact_name, others)
), mentions AS (
  SELECT fact_name, key_column, key
  FROM (
    SELECT 'fact_project_progress' AS fact_name, * FROM fact_project_progress
    UNION ALL BY NAME SELECT 'fact_project_costs' AS fact_name, * FROM fact_project_costs
    UNION ALL BY NAME SELECT 'fact_equipment_usage' AS fact_name, * FROM fact_equipment_usage
    UNION ALL BY NAME SELECT 'fact_safety_incidents' AS fact_name, * FROM fact_safety_incidents
  ) UNPIVOT INCLUDE NULLS (key FOR key_column IN (
    project_key, date_key, contractor_key, material_key, equipment_key, site_key, worker_key))
), members AS (
  SELECT 'project_key' AS owner, project_key AS member FROM dim_project
  UNION ALL SELECT 'site_key', site_key FROM dim_site
  UNION ALL SELECT 'contractor_key', contractor_key FROM dim_contractor
  UNION ALL SELECT 'worker_key', worker_key FROM dim_worker
  UNION ALL SELECT 'equipment_key', equipment_key FROM dim_equipment
  UNION ALL SELECT 'material_key', material_key FROM dim_material
  UNION ALL SELECT 'date_key', date_key FROM dim_date
)
SELECT d.fact_name, d.key_column,
       count(key) AS checked_rows,
       count(m.fact_name) - count(key) AS null_keys,
       count(key) - count(member) AS violations,
       (SELECT count(*) FROM members WHERE owner = d.key_column) - count(DISTINCT member)
         AS unused_members
FROM declared d
LEFT JOIN mentions m USING (fact_name, key_column)
LEFT JOIN members ON owner = d.key_column AND member = key
GROUP BY d.fact_name, d.key_column
