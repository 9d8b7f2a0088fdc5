SELECT incident_id, i.project_id, incident_date, severity,
       report_date, weather, workers_on_site, delay_hours
FROM loaded_incidents i
LEFT JOIN loaded_progress r
  ON r.project_id IS NOT DISTINCT FROM i.project_id
 AND report_date BETWEEN incident_date - 7 AND incident_date
QUALIFY row_number() OVER (PARTITION BY i.src_order ORDER BY report_date DESC) = 1
