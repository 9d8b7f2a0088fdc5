SELECT *,
       (((actual_material_cost_myr * 100000)::HUGEINT
          // nullif(quantity_consumed * 100, 0)::HUGEINT)
          ::DECIMAL(30,0) * 0.001)::DECIMAL(28,2) AS realized_unit_cost_myr
FROM (
  SELECT project_name, m.material_id, material_name, category, unit,
         sum(quantity)::DECIMAL(28,2) AS quantity_consumed,
         sum(actual_cost_myr)::DECIMAL(28,2) AS actual_material_cost_myr
  FROM project_spending r JOIN dim_material m ON m.material_id IS NOT DISTINCT FROM r.material_id
  WHERE cost_category = 'Material'
  GROUP BY ALL
)
