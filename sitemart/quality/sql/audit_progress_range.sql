SELECT 'progress_range' AS audit_name, src_order, project_id, report_date AS record_date,
       list_filter([planned_progress_pct, actual_progress_pct], lambda pct: pct < 0 OR pct > 100)[1]
         AS bad_value,
       NOT is_last AS replaced
FROM judged_progress
WHERE bad_value IS NOT NULL
