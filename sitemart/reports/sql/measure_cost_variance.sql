SELECT *,
       if(coalesce(total_planned_cost, total_actual_cost) IS NULL, NULL,
          coalesce(total_planned_cost, 0) - coalesce(total_actual_cost, 0))::DECIMAL(28,2)
         AS cost_variance,
       cost_variance::DOUBLE / nullif(total_planned_cost, 0) AS cost_variance_ratio
FROM (
  SELECT grain,
         if(grain LIKE 'type%', project_type, NULL) AS project_type,
         if(grain LIKE '%category', cost_category, NULL) AS cost_category,
         sum(actual_cost_myr)::DECIMAL(28,2) AS total_actual_cost,
         sum(planned_cost_myr)::DECIMAL(28,2) AS total_planned_cost
  FROM (SELECT *, unnest(['type_category', 'type', 'category', 'total']) AS grain
        FROM project_spending)
  GROUP BY 1, 2, 3
)
