SELECT table_name, built_rows,
       if(failed_at IS NULL, built_rows, 0) AS published_rows,
       if(failed_at IS NULL, max_key, NULL) AS max_key,
       if(failed_at IS NULL, 'SUCCESS', 'FAILED') AS run_status,
       failed_at
FROM (SELECT *, (SELECT failed_at FROM load_outcome) AS failed_at FROM star_sizes)
