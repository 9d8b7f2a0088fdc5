SELECT 'dim_project' AS table_name, project_id AS natural_id, project_key AS surrogate_key
FROM dim_project
UNION ALL SELECT 'dim_site', site_id, site_key FROM dim_site
UNION ALL SELECT 'dim_contractor', contractor_id, contractor_key FROM dim_contractor
UNION ALL SELECT 'dim_worker', worker_id, worker_key FROM dim_worker
UNION ALL SELECT 'dim_equipment', equipment_id, equipment_key FROM dim_equipment
UNION ALL SELECT 'dim_material', material_id, material_key FROM dim_material
