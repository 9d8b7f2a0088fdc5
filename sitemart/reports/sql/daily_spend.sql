SELECT date_key,
       count(*) AS cost_rows,
       sum(planned_cost_myr)::DECIMAL(28,2) AS planned_cost_myr,
       sum(actual_cost_myr)::DECIMAL(28,2) AS actual_cost_myr
FROM loaded_costs
GROUP BY date_key
