SELECT project_id, report_date, src_order, planned_progress_pct, actual_progress_pct,
       schedule_variance_pct, workers_on_site, weather, delay_hours
FROM loaded_progress
