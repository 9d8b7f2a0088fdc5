SELECT run_id, ended_at, source_rows, accepted_rows, reject_ratio,
       (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS seconds,
       source_rows / nullif(seconds, 0) AS rows_per_second
FROM etl_run_history
WHERE status = 'SUCCESS'
