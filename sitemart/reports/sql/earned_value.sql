WITH standing AS (
  SELECT * FROM project_progress
  QUALIFY report_date = max(report_date) OVER (PARTITION BY project_id)
), valued AS (
  SELECT project_id, report_date AS status_date, budget_myr,
         budget_myr::DOUBLE * planned_progress_pct / 100 AS planned_value,
         budget_myr::DOUBLE * actual_progress_pct / 100 AS earned_value,
         (SELECT coalesce(sum(actual_cost_myr), 0)::DECIMAL(28,2) FROM loaded_costs c
          WHERE c.project_id IS NOT DISTINCT FROM s.project_id AND cost_date <= report_date)
           AS actual_cost_myr
  FROM standing s
)
SELECT *,
       earned_value / nullif(actual_cost_myr, 0) AS cost_index,
       earned_value / nullif(planned_value, 0) AS schedule_index,
       budget_myr / nullif(cost_index, 0) AS estimate_at_completion
FROM valued
