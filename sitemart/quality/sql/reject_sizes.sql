-- The size of each quarantine.
SELECT 'fact_project_progress_rejects' AS table_name, count(*) AS row_count FROM reject_progress
UNION ALL SELECT 'fact_project_costs_rejects', count(*) FROM reject_costs
UNION ALL SELECT 'fact_equipment_usage_rejects', count(*) FROM reject_usage
UNION ALL SELECT 'fact_safety_incidents_rejects', count(*) FROM reject_incidents
