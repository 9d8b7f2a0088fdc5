SELECT project_id,
       count(*) AS report_days,
       count() FILTER (schedule_variance_pct < 0) AS days_behind,
       min(if(schedule_variance_pct < 0, report_date, NULL)) AS first_day_behind,
       min(schedule_variance_pct) AS worst_variance_pct
FROM loaded_progress
GROUP BY project_id
