SELECT project_id, project_name, report_date AS full_date, planned_progress_pct, actual_progress_pct
FROM project_progress
