SELECT *, operating_hours > 24 AS over_24_hours
FROM (
  SELECT equipment_id, usage_date,
         count(*) AS usage_rows,
         count(DISTINCT project_id) AS project_count,
         string_agg(DISTINCT project_id, '|' ORDER BY project_id) AS project_ids,
         sum(operating_hours)::DECIMAL(28,2) AS operating_hours
  FROM loaded_usage
  WHERE equipment_id IS NOT NULL AND project_id IS NOT NULL
  GROUP BY ALL
)
WHERE project_count > 1 OR operating_hours > 24
