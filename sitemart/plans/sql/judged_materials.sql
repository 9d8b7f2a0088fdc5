-- Every catalogue row, cleaned, and whether it is kept.
SELECT * REPLACE (if(isnan(unit_cost_myr), NULL, unit_cost_myr) AS unit_cost_myr),
       src_order = max(src_order) OVER (PARTITION BY material_id) AS kept
FROM materials
