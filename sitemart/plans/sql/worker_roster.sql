SELECT * FROM dim_worker ORDER BY worker_id NULLS LAST
