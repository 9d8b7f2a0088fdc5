SELECT project_id, project_name, project_type,
       max(report_date) AS latest_report_date,
       max(planned_progress_pct) AS planned_progress_pct,
       max(actual_progress_pct) AS actual_progress_pct,
       (max(actual_progress_pct) - max(planned_progress_pct))::DECIMAL(7,2)
         AS schedule_variance_pct,
       sum(delay_hours)::DECIMAL(28,2) AS total_delay_hours,
       ((2 * sum(workers_on_site) + count(workers_on_site)) // (2 * count(workers_on_site)))::BIGINT
         AS avg_workers_on_site
FROM project_progress
GROUP BY project_id, project_name, project_type
