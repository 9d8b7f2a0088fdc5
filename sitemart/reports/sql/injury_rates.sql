WITH records AS (
  SELECT project_id, date_trunc('month', report_date)::DATE AS month_start,
         workers_on_site, NULL AS lost_time_days
  FROM loaded_progress
  UNION ALL
  SELECT project_id, date_trunc('month', incident_date)::DATE, NULL, lost_time_days
  FROM loaded_incidents
)
SELECT m.project_id, m.month_start,
       (coalesce(sum(workers_on_site), 0) * 8)::BIGINT AS hours_worked,
       count() FILTER (lost_time_days > 0) AS injuries,
       coalesce(sum(lost_time_days), 0)::BIGINT AS lost_days,
       injuries * 1e6 / nullif(hours_worked, 0) AS frequency_rate,
       lost_days * 1e6 / nullif(hours_worked, 0) AS severity_rate
FROM (SELECT DISTINCT project_id, month_start FROM records) m
JOIN records r
  ON r.project_id IS NOT DISTINCT FROM m.project_id
 AND date_diff('month', r.month_start, m.month_start) BETWEEN 0 AND 11
GROUP BY m.project_id, m.month_start
