SELECT source_name, delay_days, count(*) AS row_count, max(share) AS share_landed
FROM (
  SELECT source_name, (make_timestamp(epoch_us(received_at))::DATE - day)::INTEGER AS delay_days,
         cume_dist() OVER (PARTITION BY source_name ORDER BY delay_days) AS share
  FROM (
    SELECT 'daily_progress' AS source_name, received_at, report_date AS day FROM judged_progress
    UNION ALL SELECT 'project_costs', received_at, cost_date FROM judged_costs
    UNION ALL SELECT 'equipment_usage', received_at, usage_date FROM judged_usage
    UNION ALL SELECT 'safety_incidents', received_at, incident_date FROM judged_incidents
  )
  WHERE day IS NOT NULL
)
GROUP BY source_name, delay_days
