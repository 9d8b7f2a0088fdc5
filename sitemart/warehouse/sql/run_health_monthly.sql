SELECT date_trunc('month', make_timestamp(epoch_us(started_at)))::DATE AS month_start,
       count() FILTER (status = 'SUCCESS') AS succeeded_runs,
       count() FILTER (status = 'FAILED') AS failed_runs,
       count() FILTER (status = 'RUNNING') AS unfinished_runs,
       sum(read)::BIGINT AS source_rows,
       sum(rejected)::BIGINT AS rejected_rows,
       sum(rejected) / nullif(sum(read), 0) AS reject_ratio,
       median((epoch_us(ended_at) - epoch_us(started_at)) / 1e6) FILTER (status = 'SUCCESS')
         AS median_seconds
FROM (
  SELECT status, started_at, ended_at,
         if(status = 'SUCCESS', source_rows, NULL) AS read,
         if(status = 'SUCCESS', rejected_rows, NULL) AS rejected
  FROM etl_run_history
)
GROUP BY month_start
