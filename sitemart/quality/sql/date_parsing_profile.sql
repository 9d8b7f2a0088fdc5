WITH declared(source_name, column_name) AS (
  VALUES ('projects', 'start_date'), ('projects', 'planned_end_date'),
         ('daily_progress', 'report_date'), ('project_costs', 'cost_date'),
         ('equipment_usage', 'usage_date'), ('safety_incidents', 'incident_date')
), cells AS (
  SELECT 'start_date' AS origin, start_date AS spelling FROM projects
  UNION ALL SELECT 'planned_end_date', planned_end_date FROM projects
  UNION ALL SELECT 'report_date', report_date FROM daily_progress
  UNION ALL SELECT 'cost_date', cost_date FROM project_costs
  UNION ALL SELECT 'usage_date', usage_date FROM equipment_usage
  UNION ALL SELECT 'incident_date', incident_date FROM safety_incidents
)
SELECT source_name, column_name,
       count(origin) AS row_count,
       count(origin) - count(spelling) AS absent_rows,
       count(spelling) - count(parsed) AS unreadable_rows,
       min(parsed) AS first_date,
       max(parsed) AS last_date
FROM declared LEFT JOIN cells ON origin = column_name LEFT JOIN valid_dates USING (spelling)
GROUP BY ALL
