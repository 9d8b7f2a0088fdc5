SELECT project_id,
       report_date + 1 AS gap_start,
       lead(report_date) OVER by_day - 1 AS gap_end,
       (gap_end - gap_start + 1)::INTEGER AS missing_days,
       (lead(actual_progress_pct) OVER by_day - actual_progress_pct)::DECIMAL(7,2)
         AS progress_change_pct
FROM loaded_progress
WINDOW by_day AS (PARTITION BY project_id ORDER BY report_date)
QUALIFY missing_days >= 3
