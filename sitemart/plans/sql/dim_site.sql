SELECT (row_number() OVER (ORDER BY site_id NULLS LAST))::INTEGER AS site_key,
       site_id, project_id, site_name, city, state,
       TRY_CAST(latitude::VARCHAR AS DECIMAL(10,7)) AS latitude,
       TRY_CAST(longitude::VARCHAR AS DECIMAL(10,7)) AS longitude,
       TRY_CAST(site_area_hectares::VARCHAR AS DECIMAL(12,2)) AS site_area_hectares
FROM judged_sites
WHERE kept
