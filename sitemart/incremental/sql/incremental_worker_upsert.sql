SELECT (row_number() OVER (ORDER BY first_increment, worker_id NULLS LAST))::INTEGER AS worker_key,
       worker_id, worker_name, contractor_id, trade, skill_level, employment_type,
       first_increment, current_increment
FROM (
  SELECT *,
         CASE WHEN received_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' THEN 1
              WHEN received_at < TIMESTAMPTZ '2025-07-01 00:00:00+00' THEN 2
              ELSE 3 END AS current_increment,
         min(current_increment) OVER (PARTITION BY worker_id) AS first_increment
  FROM judged_workers
)
WHERE kept
