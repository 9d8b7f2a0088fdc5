SELECT cost_category,
       count() FILTER (budget_variance_myr < 0) AS overrun_rows,
       sum(greatest(-budget_variance_myr, 0))::DECIMAL(28,2) AS overrun_myr,
       count() FILTER (budget_variance_myr > 0) AS saving_rows,
       sum(greatest(budget_variance_myr, 0))::DECIMAL(28,2) AS saving_myr
FROM loaded_costs
GROUP BY cost_category
