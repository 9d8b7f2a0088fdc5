SELECT row_number() OVER (ORDER BY src_order) AS progress_key,
       project_key, date_key, planned_progress_pct, actual_progress_pct, schedule_variance_pct,
       completion_ratio, work_completed_qty, workers_on_site, weather, delay_hours
FROM loaded_progress r
LEFT JOIN dim_project p ON p.project_id IS NOT DISTINCT FROM r.project_id
