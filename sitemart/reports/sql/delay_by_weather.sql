SELECT weather,
       count(*) AS report_days,
       sum(delay_hours)::DECIMAL(28,2) AS total_delay_hours,
       max(delay_hours) AS worst_delay_hours,
       avg(workers_on_site) AS avg_workers_on_site,
       max(report_date) AS last_reported_on
FROM loaded_progress
GROUP BY weather
