SELECT cost_id, cost_date, client_name, project_name, contractor_name, cost_category,
       planned_cost_myr, actual_cost_myr
FROM loaded_costs r
JOIN dim_project p ON p.project_id IS NOT DISTINCT FROM r.project_id
JOIN dim_contractor c ON c.contractor_id IS NOT DISTINCT FROM r.contractor_id
