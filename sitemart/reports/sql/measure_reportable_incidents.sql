SELECT state, trade, count(*) AS incident_count, count() FILTER (reportable) AS reportable_incidents
FROM loaded_incidents r
JOIN dim_site s ON s.site_id IS NOT DISTINCT FROM r.site_id
JOIN dim_worker w ON w.worker_id IS NOT DISTINCT FROM r.worker_id
GROUP BY ALL
