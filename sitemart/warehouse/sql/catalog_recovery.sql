SELECT table_name AS relation_name, built_rows AS row_count FROM star_sizes
UNION ALL SELECT 'vw_project_progress_summary', count(*) FROM vw_project_progress_summary
UNION ALL SELECT 'vw_budget_vs_actual', count(*) FROM vw_budget_vs_actual
UNION ALL SELECT 'vw_equipment_utilization', count(*) FROM vw_equipment_utilization
UNION ALL SELECT 'vw_material_consumption', count(*) FROM vw_material_consumption
UNION ALL SELECT 'vw_safety_incident_summary', count(*) FROM vw_safety_incident_summary
UNION ALL SELECT 'vw_project_delay_risk', count(*) FROM vw_project_delay_risk
