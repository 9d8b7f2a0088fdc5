SELECT 'site_unknown_project' AS finding, site_id AS record_id, s.project_id AS stated_id,
       NULL::VARCHAR AS master_id
FROM dim_site s ANTI JOIN dim_project p ON p.project_id IS NOT DISTINCT FROM s.project_id
UNION ALL
SELECT 'worker_unknown_contractor', worker_id, w.contractor_id, NULL
FROM dim_worker w ANTI JOIN dim_contractor c ON c.contractor_id IS NOT DISTINCT FROM w.contractor_id
UNION ALL
SELECT 'incident_site_mismatch', incident_id, i.project_id, s.project_id
FROM loaded_incidents i JOIN dim_site s ON s.site_id IS NOT DISTINCT FROM i.site_id
WHERE i.project_id IS DISTINCT FROM s.project_id
UNION ALL
SELECT 'incident_employer_mismatch', incident_id, i.contractor_id, w.contractor_id
FROM loaded_incidents i JOIN dim_worker w ON w.worker_id IS NOT DISTINCT FROM i.worker_id
WHERE i.contractor_id IS DISTINCT FROM w.contractor_id
