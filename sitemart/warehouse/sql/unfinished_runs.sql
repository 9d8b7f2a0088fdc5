SELECT run_id, started_at, raw_data_dir, warehouse_schema
FROM etl_run_history JOIN run_config_snapshot USING (run_id)
WHERE ended_at IS NULL
