SELECT (row_number() OVER (ORDER BY equipment_id NULLS LAST))::INTEGER AS equipment_key,
       equipment_id, equipment_name, equipment_type, manufacturer, model, ownership_type, status,
       TRY_CAST(hourly_rate_myr::VARCHAR AS DECIMAL(12,2)) AS hourly_rate_myr
FROM judged_equipment
WHERE kept
