SELECT error_message AS cause,
       count(*) AS failed_runs,
       max(ended_at) AS last_failed_at
FROM etl_run_history
WHERE status = 'FAILED'
GROUP BY cause
