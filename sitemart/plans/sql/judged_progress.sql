-- Every progress row, cleaned, and whether it is last, valid and so kept.
SELECT r.* REPLACE (
         parsed AS report_date,
         if(isnan(planned_progress_pct), NULL, planned_progress_pct) AS planned_progress_pct,
         if(isnan(actual_progress_pct), NULL, actual_progress_pct) AS actual_progress_pct,
         if(isnan(work_completed_qty), NULL, work_completed_qty) AS work_completed_qty,
         coalesce(weather, 'Unknown') AS weather,
         if(isnan(delay_hours), NULL, delay_hours) AS delay_hours),
       src_order = max(src_order) OVER (PARTITION BY project_id, parsed) AS is_last,
       parsed IS NOT NULL
         AND coalesce(r.planned_progress_pct BETWEEN 0 AND 100, false)
         AND coalesce(r.actual_progress_pct BETWEEN 0 AND 100, false)
         AND coalesce(workers_on_site >= 0, true) AS is_valid,
       is_last AND is_valid AS kept
FROM daily_progress r LEFT JOIN valid_dates ON spelling = r.report_date
