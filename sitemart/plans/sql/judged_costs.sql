-- Every cost row, cleaned, and whether it is last, valid and so kept.
SELECT r.* REPLACE (
         parsed AS cost_date,
         if(isnan(planned_cost_myr), NULL, planned_cost_myr) AS planned_cost_myr,
         if(isnan(actual_cost_myr), NULL, actual_cost_myr) AS actual_cost_myr,
         if(isnan(quantity), NULL, quantity) AS quantity),
       src_order = max(src_order) OVER (PARTITION BY cost_id) AS is_last,
       parsed IS NOT NULL
         AND NOT coalesce(r.planned_cost_myr < 0, false)
         AND NOT coalesce(r.actual_cost_myr < 0, false) AS is_valid,
       is_last AND is_valid AS kept
FROM project_costs r LEFT JOIN valid_dates ON spelling = r.cost_date
