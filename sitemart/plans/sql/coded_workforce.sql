SELECT printf('WRK%04d', worker_key) AS worker_code,
       contractor_id, trade, skill_level, employment_type
FROM dim_worker
