SELECT source_name, id_column,
       count() FILTER (kept) AS kept_rows,
       count() FILTER (unresolved) AS all_unresolved,
       count() FILTER (unresolved AND kept) AS kept_unresolved,
       kept_unresolved > 0 AND id_column <> 'material_id' AS blocks
FROM (
  SELECT source_name, unnest(ids) AS id_column
  FROM (VALUES
    ('daily_progress', ['project_id']),
    ('project_costs', ['project_id', 'contractor_id', 'material_id']),
    ('equipment_usage', ['project_id', 'equipment_id']),
    ('safety_incidents', ['project_id', 'site_id', 'contractor_id', 'worker_id'])
  ) declared(source_name, ids)
)
LEFT JOIN id_mentions USING (source_name, id_column)
GROUP BY source_name, id_column
