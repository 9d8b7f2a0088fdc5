SELECT source_name, unnest(map_keys(faults)) AS column_name, row_count, rejected_rows,
       unnest(map_values(faults)) AS faulty_rows
FROM (
  SELECT 'daily_progress' AS source_name, count(*) AS row_count,
         count() FILTER (NOT kept) AS rejected_rows,
         MAP {'report_date': count(*) - count(report_date),
              'planned_progress_pct':
                count(*) - count() FILTER (planned_progress_pct BETWEEN 0 AND 100),
              'actual_progress_pct':
                count(*) - count() FILTER (actual_progress_pct BETWEEN 0 AND 100),
              'workers_on_site': count() FILTER (workers_on_site < 0)} AS faults
  FROM judged_progress WHERE is_last
  UNION ALL
  SELECT 'project_costs', count(*), count() FILTER (NOT kept),
         MAP {'cost_date': count(*) - count(cost_date),
              'planned_cost_myr': count() FILTER (planned_cost_myr < 0),
              'actual_cost_myr': count() FILTER (actual_cost_myr < 0)}
  FROM judged_costs WHERE is_last
  UNION ALL
  SELECT 'equipment_usage', count(*), count() FILTER (NOT kept),
         MAP {'usage_date': count(*) - count(usage_date),
              'operating_hours': count(*) - count() FILTER (operating_hours BETWEEN 0 AND 24),
              'idle_hours': count() FILTER (idle_hours < 0)}
  FROM judged_usage WHERE is_last
  UNION ALL
  SELECT 'safety_incidents', count(*), count() FILTER (NOT kept),
         MAP {'incident_date': count(*) - count(incident_date),
              'lost_time_days': count() FILTER (lost_time_days < 0),
              'medical_cost_myr': count() FILTER (medical_cost_myr < 0)}
  FROM judged_incidents WHERE is_last
)
