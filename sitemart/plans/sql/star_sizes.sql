-- The size and greatest key of each table of the star, in load order.
SELECT 1 AS load_position, 'dim_project' AS table_name, count(*) AS built_rows,
       max(project_key)::BIGINT AS max_key
FROM dim_project
UNION ALL SELECT 2, 'dim_site', count(*), max(site_key) FROM dim_site
UNION ALL SELECT 3, 'dim_contractor', count(*), max(contractor_key) FROM dim_contractor
UNION ALL SELECT 4, 'dim_worker', count(*), max(worker_key) FROM dim_worker
UNION ALL SELECT 5, 'dim_equipment', count(*), max(equipment_key) FROM dim_equipment
UNION ALL SELECT 6, 'dim_material', count(*), max(material_key) FROM dim_material
UNION ALL SELECT 7, 'dim_date', count(*), max(date_key) FROM dim_date
UNION ALL SELECT 8, 'fact_project_progress', count(*), max(progress_key) FROM fact_project_progress
UNION ALL SELECT 9, 'fact_project_costs', count(*), max(cost_key) FROM fact_project_costs
UNION ALL SELECT 10, 'fact_equipment_usage', count(*), max(usage_key) FROM fact_equipment_usage
UNION ALL SELECT 11, 'fact_safety_incidents', count(*), max(incident_key) FROM fact_safety_incidents
