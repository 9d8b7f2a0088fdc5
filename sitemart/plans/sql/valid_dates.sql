-- Every spelling of a real day that occurs in a date column.
SELECT spelling, TRY_CAST(spelling AS DATE) AS parsed
FROM (
  SELECT start_date AS spelling FROM projects
  UNION SELECT planned_end_date FROM projects
  UNION SELECT report_date FROM daily_progress
  UNION SELECT cost_date FROM project_costs
  UNION SELECT usage_date FROM equipment_usage
  UNION SELECT incident_date FROM safety_incidents
)
WHERE regexp_full_match(spelling, '\d{4}-\d\d?-\d\d?') AND parsed >= DATE '0001-01-01'
