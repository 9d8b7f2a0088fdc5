WITH placed AS (
  SELECT *, count(*) FILTER (is_valid) OVER record AS valid_before,
         lead(if(is_valid, received_at, NULL) IGNORE NULLS) OVER record AS resolved_at,
         max(received_at) OVER (PARTITION BY source_name) AS last_landing
  FROM judged_records
  WHERE source_name IS NOT NULL
  WINDOW record AS (PARTITION BY source_name, record_id, record_date ORDER BY src_order)
)
SELECT source_name, src_order, members['dim_project'] AS project_id, received_at AS opened_at,
       count(*) OVER run AS invalid_rows,
       valid_before > 0 AS displaced_valid,
       resolved_at,
       (epoch_us(coalesce(resolved_at, last_landing)) - epoch_us(received_at)) / 86400e6 AS age_days
FROM placed
WHERE NOT is_valid
WINDOW run AS (PARTITION BY source_name, record_id, record_date, valid_before)
QUALIFY src_order = min(src_order) OVER run
