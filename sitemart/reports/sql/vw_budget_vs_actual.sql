-- Quotients are cut to thousandths in integers, so that the cast rounds only once.
SELECT *,
       (((actual_cost_myr * 10000000)::HUGEINT
          // nullif(budget_myr::DECIMAL(28,2) * 100, 0)::HUGEINT)
          ::DECIMAL(30,0) * 0.001)::DECIMAL(28,2) AS budget_consumed_pct
FROM (
  SELECT project_id, project_name, budget_myr,
         sum(planned_cost_myr)::DECIMAL(28,2) AS planned_cost_myr,
         sum(actual_cost_myr)::DECIMAL(28,2) AS actual_cost_myr,
         sum(budget_variance_myr)::DECIMAL(28,2) AS budget_variance_myr
  FROM project_spending
  GROUP BY ALL
)
