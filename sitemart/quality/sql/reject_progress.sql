SELECT * EXCLUDE (received_at, is_last, is_valid, kept),
       'invalid_date_progress_or_worker_count' AS reject_reason
FROM judged_progress
WHERE is_last AND NOT is_valid
