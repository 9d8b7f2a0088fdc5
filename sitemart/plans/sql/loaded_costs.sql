-- Kept costs with warehouse values.
SELECT * REPLACE (
         TRY_CAST(planned_cost_myr::VARCHAR AS DECIMAL(18,2)) AS planned_cost_myr,
         TRY_CAST(actual_cost_myr::VARCHAR AS DECIMAL(18,2)) AS actual_cost_myr,
         TRY_CAST(quantity::VARCHAR AS DECIMAL(16,2)) AS quantity),
       TRY_CAST((r.planned_cost_myr - r.actual_cost_myr)::VARCHAR AS DECIMAL(18,2))
         AS budget_variance_myr,
       strftime(cost_date, '%Y%m%d')::INTEGER AS date_key
FROM judged_costs r
WHERE kept
