SELECT (row_number() OVER (ORDER BY material_id NULLS LAST))::INTEGER AS material_key,
       material_id, material_name, category, unit,
       TRY_CAST(unit_cost_myr::VARCHAR AS DECIMAL(14,2)) AS unit_cost_myr,
       supplier_name
FROM judged_materials
WHERE kept
