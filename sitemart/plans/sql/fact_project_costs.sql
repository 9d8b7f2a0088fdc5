SELECT row_number() OVER (ORDER BY src_order) AS cost_key,
       project_key, date_key, contractor_key, material_key, cost_category,
       planned_cost_myr, actual_cost_myr, budget_variance_myr, quantity
FROM loaded_costs r
LEFT JOIN dim_project p ON p.project_id IS NOT DISTINCT FROM r.project_id
LEFT JOIN dim_contractor c ON c.contractor_id IS NOT DISTINCT FROM r.contractor_id
LEFT JOIN dim_material m ON m.material_id IS NOT DISTINCT FROM r.material_id
