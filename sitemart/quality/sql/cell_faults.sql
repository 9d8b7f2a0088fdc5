-- Every cell that has a load rule, and which of its rules it breaks. A number rounds across a
-- limit exactly when it is within half a last place of it.
WITH cells AS (
  SELECT source_name, kept, unnest(map_entries(cell_values), recursive := true)
  FROM (
    SELECT 'projects' AS source_name, kept, r::MAP(VARCHAR, VARCHAR) AS cell_values
    FROM judged_projects r
    UNION ALL SELECT 'sites', kept, r::MAP(VARCHAR, VARCHAR) FROM judged_sites r
    UNION ALL SELECT 'contractors', kept, r::MAP(VARCHAR, VARCHAR) FROM judged_contractors r
    UNION ALL SELECT 'workers', kept, r::MAP(VARCHAR, VARCHAR) FROM judged_workers r
    UNION ALL SELECT 'equipment', kept, r::MAP(VARCHAR, VARCHAR) FROM judged_equipment r
    UNION ALL SELECT 'materials', kept, r::MAP(VARCHAR, VARCHAR) FROM judged_materials r
    UNION ALL SELECT 'daily_progress', kept, r::MAP(VARCHAR, VARCHAR) FROM judged_progress r
    UNION ALL SELECT 'project_costs', kept, r::MAP(VARCHAR, VARCHAR) FROM judged_costs r
    UNION ALL SELECT 'equipment_usage', kept, r::MAP(VARCHAR, VARCHAR) FROM judged_usage r
    UNION ALL SELECT 'safety_incidents', kept, r::MAP(VARCHAR, VARCHAR) FROM judged_incidents r
  )
)
SELECT rules.*, kept,
       if(max_length IS NULL, NULL, length(value)) AS text_length,
       kept IS NOT NULL AND value IS NULL AS is_missing,
       TRY_CAST(value AS DOUBLE) AS number,
       number <= (low - 0.005)::DOUBLE OR number >= (high + 0.005)::DOUBLE AS is_out_of_range,
       text_length > max_length
         OR abs(number)
           >= (repeat('9', digits - places) || '.' || repeat('9', places) || '5')::DOUBLE
         AS is_oversized
FROM load_rules rules
LEFT JOIN cells ON cells.source_name = rules.source_name AND cells.key = rules.column_name
