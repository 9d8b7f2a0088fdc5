SELECT p.project_id, p.project_name, status, p.budget_myr,
       s.planned_progress_pct, s.actual_progress_pct, delay_risk,
       actual_cost_myr, budget_variance_myr, budget_consumed_pct,
       (SELECT (((sum(utilization_pct) * 1000)::BIGINT // count(*)) * 0.001)::DECIMAL(6,2)
        FROM loaded_usage u WHERE u.project_id IS NOT DISTINCT FROM p.project_id)
         AS avg_utilization_pct,
       (SELECT count(*) FROM loaded_incidents i
        WHERE reportable AND i.project_id IS NOT DISTINCT FROM p.project_id) AS reportable_incidents
FROM dim_project p
LEFT JOIN vw_project_progress_summary s ON s.project_id IS NOT DISTINCT FROM p.project_id
LEFT JOIN vw_project_delay_risk r ON r.project_id IS NOT DISTINCT FROM p.project_id
LEFT JOIN vw_budget_vs_actual b ON b.project_id IS NOT DISTINCT FROM p.project_id
