SELECT run_id,
       settings ->> 'raw_data_dir' AS raw_data_dir,
       settings ->> 'processed_data_dir' AS processed_data_dir,
       lower(settings ->> 'warehouse_target') AS warehouse_target,
       if(warehouse_target = 'cloud', settings ->> 'cloud_schema', settings ->> 'warehouse_schema')
         AS warehouse_schema,
       if(warehouse_target = 'cloud', settings ->> 'cloud_database', NULL) AS cloud_database,
       TRY_CAST(settings ->> 'reject_threshold' AS DOUBLE) AS reject_threshold,
       TRY_CAST(settings ->> 'batch_size' AS INTEGER) AS batch_size
FROM (
  SELECT run_id, if(json_valid(settings_json), settings_json, '{}')::JSON AS settings
  FROM run_events
  WHERE status = 'RUNNING'
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY event_time, event_id) = 1
)
