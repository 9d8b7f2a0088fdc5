SELECT cost_id, cost_date, project_id, material_id, quantity, actual_cost_myr
FROM loaded_costs
WHERE cost_category = 'Material'
