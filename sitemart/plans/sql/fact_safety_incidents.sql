SELECT row_number() OVER (ORDER BY src_order) AS incident_key,
       project_key, site_key, contractor_key, worker_key, date_key,
       incident_type, severity, lost_time_days, medical_cost_myr, reportable
FROM loaded_incidents r
LEFT JOIN dim_project p ON p.project_id IS NOT DISTINCT FROM r.project_id
LEFT JOIN dim_site s ON s.site_id IS NOT DISTINCT FROM r.site_id
LEFT JOIN dim_contractor c ON c.contractor_id IS NOT DISTINCT FROM r.contractor_id
LEFT JOIN dim_worker w ON w.worker_id IS NOT DISTINCT FROM r.worker_id
