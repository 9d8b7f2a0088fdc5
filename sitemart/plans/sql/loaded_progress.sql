-- Kept progress with warehouse values. A double is rounded from its shortest spelling.
SELECT * REPLACE (
         TRY_CAST(planned_progress_pct::VARCHAR AS DECIMAL(6,2)) AS planned_progress_pct,
         TRY_CAST(actual_progress_pct::VARCHAR AS DECIMAL(6,2)) AS actual_progress_pct,
         TRY_CAST(work_completed_qty::VARCHAR AS DECIMAL(14,2)) AS work_completed_qty,
         TRY_CAST(delay_hours::VARCHAR AS DECIMAL(8,2)) AS delay_hours),
       (round_even((r.actual_progress_pct - r.planned_progress_pct) * 100, 0) / 100)::DECIMAL(7,2)
         AS schedule_variance_pct,
       (round_even(r.actual_progress_pct / 100 * 10000, 0) / 10000)::DECIMAL(6,4)
         AS completion_ratio,
       strftime(report_date, '%Y%m%d')::INTEGER AS date_key
FROM judged_progress r
WHERE kept
