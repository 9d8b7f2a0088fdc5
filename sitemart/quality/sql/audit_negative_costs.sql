SELECT 'negative_costs' AS audit_name, src_order, project_id, cost_date AS record_date,
       list_filter([planned_cost_myr, actual_cost_myr], lambda cost: cost < 0)[1] AS bad_value,
       NOT is_last AS replaced
FROM judged_costs
WHERE bad_value IS NOT NULL
