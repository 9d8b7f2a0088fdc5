SELECT source_name, received_date,
       count(*) AS row_count,
       count() FILTER (NOT is_valid) AS invalid_rows,
       count() FILTER (own_date < received_date - 7) AS late_rows,
       invalid_rows / row_count AS invalid_ratio,
       invalid_rows * 20 >= row_count AS alert
FROM (
  SELECT *, make_timestamp(epoch_us(received_at))::DATE AS received_date
  FROM (
    SELECT 'daily_progress' AS source_name, received_at, report_date AS own_date, is_valid
    FROM judged_progress
    UNION ALL SELECT 'project_costs', received_at, cost_date, is_valid FROM judged_costs
    UNION ALL SELECT 'equipment_usage', received_at, usage_date, is_valid FROM judged_usage
    UNION ALL SELECT 'safety_incidents', received_at, incident_date, is_valid FROM judged_incidents
  )
)
GROUP BY source_name, received_date
