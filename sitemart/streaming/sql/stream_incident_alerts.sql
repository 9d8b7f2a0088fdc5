SELECT incident_id, a.project_id, a.site_id, city, severity, incident_date, first_flagged_at,
       NOT is_last AS withdrawn
FROM (
  SELECT *, min(received_at) OVER (PARTITION BY incident_id) AS first_flagged_at
  FROM judged_incidents
  WHERE reportable AND is_valid
  QUALIFY src_order = max(src_order) OVER (PARTITION BY incident_id)
) a
LEFT JOIN dim_site s ON s.site_id IS NOT DISTINCT FROM a.site_id
