SELECT (row_number() OVER (ORDER BY worker_id NULLS LAST))::INTEGER AS worker_key,
       worker_id, worker_name, contractor_id, trade, skill_level, employment_type
FROM judged_workers
WHERE kept
