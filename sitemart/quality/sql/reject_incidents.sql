SELECT * EXCLUDE (received_at, is_last, is_valid, kept),
       'invalid_date_or_negative_measure' AS reject_reason
FROM judged_incidents
WHERE is_last AND NOT is_valid
