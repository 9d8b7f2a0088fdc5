SELECT project_id, report_date, schedule_variance_pct,
       (actual_progress_pct - planned_progress_pct)::DECIMAL(7,2) AS recomputed_variance_pct
FROM loaded_progress
WHERE schedule_variance_pct <> recomputed_variance_pct
