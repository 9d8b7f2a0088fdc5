WITH starts AS (
  SELECT *, coalesce(usage_date - lag(usage_date) OVER (
           PARTITION BY equipment_id, project_id ORDER BY usage_date) > 7, true) AS is_start
  FROM loaded_usage
), numbered AS (
  SELECT *, sum(is_start::INTEGER) OVER (
           PARTITION BY equipment_id, project_id ORDER BY usage_date) AS deployment
  FROM starts
)
SELECT equipment_id, project_id,
       min(usage_date) AS start_date,
       max(usage_date) AS end_date,
       count(DISTINCT usage_date) AS active_days,
       sum(operating_hours)::DECIMAL(28,2) AS operating_hours,
       sum(idle_hours)::DECIMAL(28,2) AS idle_hours,
       sum(maintenance_cost_myr)::DECIMAL(28,2) AS maintenance_cost_myr
FROM numbered
GROUP BY equipment_id, project_id, deployment
