SELECT project_id, month_start,
       coalesce(sum(hours) OVER earlier, 0)::DECIMAL(28,2) AS opening_delay_hours,
       hours::DECIMAL(28,2) AS delay_hours,
       (opening_delay_hours + hours)::DECIMAL(28,2) AS cumulative_delay_hours
FROM (
  SELECT project_id, date_trunc('month', report_date)::DATE AS month_start,
         sum(coalesce(delay_hours, 0)) AS hours
  FROM loaded_progress
  GROUP BY ALL
)
WINDOW earlier AS (
  PARTITION BY project_id ORDER BY month_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
