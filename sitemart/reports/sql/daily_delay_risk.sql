-- The rating that each kept report gave its project on its day.
SELECT *,
       CASE WHEN schedule_variance_pct <= -10 OR delay_hours >= 500 THEN 'High'
            WHEN schedule_variance_pct <= -5 OR delay_hours >= 250 THEN 'Medium'
            ELSE 'Low' END AS delay_risk
FROM (
  SELECT project_id, report_date AS assessment_date, actual_progress_pct, schedule_variance_pct,
         (sum(delay_hours) OVER (PARTITION BY project_id ORDER BY report_date))::DECIMAL(28,2)
           AS delay_hours
  FROM loaded_progress
)
