SELECT table_name, 0::BIGINT AS rows_after_stop, published_rows AS rows_after_restart,
       if(failed_at IS NULL, 'RUNNING', 'FAILED') AS first_status, run_status AS second_status
FROM warehouse_full_load
