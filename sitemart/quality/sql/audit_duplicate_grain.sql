SELECT project_id, report_date,
       count(*) AS row_count,
       count(DISTINCT actual_progress_pct) AS actual_value_count,
       max(src_order) AS last_src_order
FROM judged_progress
WHERE report_date IS NOT NULL
GROUP BY project_id, report_date
HAVING row_count > 1
