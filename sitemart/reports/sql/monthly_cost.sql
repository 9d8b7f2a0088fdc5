SELECT *,
       if(coalesce(planned_cost_myr, actual_cost_myr) IS NULL, NULL,
          coalesce(planned_cost_myr, 0) - coalesce(actual_cost_myr, 0))::DECIMAL(28,2)
         AS cost_variance,
       cost_variance::DOUBLE / nullif(planned_cost_myr, 0) AS cost_variance_ratio
FROM (
  SELECT project_id, project_name, date_trunc('month', cost_date)::DATE AS month_start,
         count(*) AS cost_rows,
         sum(planned_cost_myr)::DECIMAL(28,2) AS planned_cost_myr,
         sum(actual_cost_myr)::DECIMAL(28,2) AS actual_cost_myr
  FROM project_spending
  GROUP BY ALL
)
