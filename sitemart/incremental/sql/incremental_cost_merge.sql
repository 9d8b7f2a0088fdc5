SELECT cost_id, src_order, project_id, contractor_id, material_id, cost_date, cost_category,
       planned_cost_myr, actual_cost_myr, quantity,
       CASE WHEN received_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' THEN 1
            WHEN received_at < TIMESTAMPTZ '2025-07-01 00:00:00+00' THEN 2
            ELSE 3 END AS increment_no
FROM loaded_costs
