SELECT source_name, natural_id,
       count(*) AS row_count,
       count(DISTINCT (texts, numbers)) AS version_count,
       max(src_order) AS last_src_order
FROM (
  SELECT * REPLACE (list_transform(numbers, lambda n: if(isnan(n), NULL, n)) AS numbers)
  FROM (
    SELECT 'projects' AS source_name, project_id AS natural_id, src_order,
           [project_name, project_type, status, start_date, planned_end_date, client_name] AS texts,
           [budget_myr] AS numbers
    FROM projects
    UNION ALL
    SELECT 'sites', site_id, src_order, [project_id, site_name, city, state],
           [latitude, longitude, site_area_hectares]
    FROM sites
    UNION ALL
    SELECT 'contractors', contractor_id, src_order, [contractor_name, specialization, cidb_grade],
           [safety_rating]
    FROM contractors
    UNION ALL
    SELECT 'workers', worker_id, src_order,
           [worker_name, contractor_id, trade, skill_level, employment_type], []
    FROM workers
    UNION ALL
    SELECT 'equipment', equipment_id, src_order,
           [equipment_name, equipment_type, manufacturer, model, ownership_type, status],
           [hourly_rate_myr]
    FROM equipment
    UNION ALL
    SELECT 'materials', material_id, src_order, [material_name, category, unit, supplier_name],
           [unit_cost_myr]
    FROM materials
  )
)
GROUP BY source_name, natural_id
HAVING row_count > 1
