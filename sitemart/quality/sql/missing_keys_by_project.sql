WITH keys AS (
  SELECT project_id, [report_date::VARCHAR] AS others FROM judged_progress
  UNION ALL
  SELECT project_id, [cost_date::VARCHAR, contractor_key::VARCHAR]
  FROM judged_costs r
  LEFT JOIN dim_contractor c ON c.contractor_id IS NOT DISTINCT FROM r.contractor_id
  UNION ALL
  SELECT project_id, [usage_date::VARCHAR, equipment_key::VARCHAR]
  FROM judged_usage r
  LEFT JOIN dim_equipment e ON e.equipment_id IS NOT DISTINCT FROM r.equipment_id
  UNION ALL
  SELECT r.project_id, [incident_date::VARCHAR, site_key::VARCHAR, contractor_key::VARCHAR]
  FROM judged_incidents r
  LEFT JOIN dim_site s ON s.site_id IS NOT DISTINCT FROM r.site_id
  LEFT JOIN dim_contractor c ON c.contractor_id IS NOT DISTINCT FROM r.contractor_id
)
SELECT keys.project_id,
       (sum(len(others) - list_count(others)) + count(*) - count(project_key))::BIGINT
         AS failed_rows
FROM keys LEFT JOIN dim_project p ON p.project_id IS NOT DISTINCT FROM keys.project_id
GROUP BY keys.project_id
HAVING failed_rows > 0
