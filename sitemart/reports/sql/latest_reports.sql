SELECT report_id, project_id, report_date, planned_progress_pct, actual_progress_pct,
       work_completed_qty, workers_on_site, weather, delay_hours
FROM loaded_progress
QUALIFY report_date = max(report_date) OVER (PARTITION BY project_id)
