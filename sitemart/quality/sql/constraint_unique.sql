WITH keys AS (
  SELECT 'projects' AS source_name, [project_id] AS key, kept FROM judged_projects
  UNION ALL SELECT 'sites', [site_id], kept FROM judged_sites
  UNION ALL SELECT 'contractors', [contractor_id], kept FROM judged_contractors
  UNION ALL SELECT 'workers', [worker_id], kept FROM judged_workers
  UNION ALL SELECT 'equipment', [equipment_id], kept FROM judged_equipment
  UNION ALL SELECT 'materials', [material_id], kept FROM judged_materials
  UNION ALL SELECT 'daily_progress', [project_id, report_date::VARCHAR], kept FROM judged_progress
  UNION ALL
  SELECT 'equipment_usage', [equipment_id, project_id, usage_date::VARCHAR], kept FROM judged_usage
)
SELECT source_name,
       count(key) - count(DISTINCT key) AS all_violations,
       count(key) FILTER (kept) - count(DISTINCT key) FILTER (kept) AS kept_violations,
       kept_violations > 0 AS blocks
FROM (SELECT unnest(['projects', 'sites', 'contractors', 'workers', 'equipment', 'materials',
                     'daily_progress', 'equipment_usage']) AS source_name)
LEFT JOIN (SELECT * FROM keys WHERE list_count(key) = len(key)) USING (source_name)
GROUP BY source_name
