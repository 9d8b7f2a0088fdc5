SELECT *,
       (((actual_cost_myr * 100000)::HUGEINT // (quantity * 100)::HUGEINT)::DECIMAL(30,0) * 0.001)
         ::DECIMAL(28,2) AS realized_unit_cost_myr,
       (quantity * unit_cost_myr - actual_cost_myr)::DECIMAL(38,2) AS price_variance_myr
FROM (
  SELECT m.material_id, date_trunc('month', cost_date)::DATE AS month_start,
         supplier_name, unit_cost_myr,
         sum(quantity)::DECIMAL(28,2) AS quantity,
         sum(actual_cost_myr)::DECIMAL(28,2) AS actual_cost_myr
  FROM loaded_costs c JOIN dim_material m ON m.material_id IS NOT DISTINCT FROM c.material_id
  WHERE cost_category = 'Material' AND c.quantity > 0 AND c.actual_cost_myr IS NOT NULL
  GROUP BY ALL
)
