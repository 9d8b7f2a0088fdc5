SELECT project_id, date_trunc('month', day)::DATE AS month_start,
       count() FILTER (kind = 'report') AS report_days,
       max(actual_progress_pct) AS actual_progress_pct,
       coalesce(sum(workers_on_site), 0)::BIGINT AS worker_days,
       coalesce(sum(delay_hours), 0)::DECIMAL(28,2) AS delay_hours,
       coalesce(sum(actual_cost_myr), 0)::DECIMAL(28,2) AS actual_cost_myr,
       coalesce(sum(operating_hours), 0)::DECIMAL(28,2) AS operating_hours,
       count() FILTER (kind = 'incident') AS incident_count,
       coalesce(sum(lost_time_days), 0)::BIGINT AS lost_time_days,
       incident_count * 1000 / nullif(worker_days, 0) AS incidents_per_1000_worker_days
FROM (
  SELECT *, 'report' AS kind, report_date AS day FROM loaded_progress
  UNION ALL BY NAME SELECT *, 'cost' AS kind, cost_date AS day FROM loaded_costs
  UNION ALL BY NAME SELECT *, 'usage' AS kind, usage_date AS day FROM loaded_usage
  UNION ALL BY NAME SELECT *, 'incident' AS kind, incident_date AS day FROM loaded_incidents
)
GROUP BY project_id, month_start
