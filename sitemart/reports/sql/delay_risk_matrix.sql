SELECT project_type, delay_risk, count(*) AS project_count,
       sum(budget_myr)::DECIMAL(28,2) AS budget_myr
FROM vw_project_delay_risk r JOIN dim_project p ON p.project_id IS NOT DISTINCT FROM r.project_id
GROUP BY ALL
