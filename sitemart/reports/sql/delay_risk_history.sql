SELECT project_id, month_start, assessment_date, schedule_variance_pct, delay_hours, delay_risk,
       lag(delay_risk) OVER (PARTITION BY project_id ORDER BY month_start) AS previous_risk
FROM (
  SELECT *, date_trunc('month', assessment_date)::DATE AS month_start
  FROM daily_delay_risk
  QUALIFY assessment_date = max(assessment_date) OVER (PARTITION BY project_id, month_start)
)
