SELECT * EXCLUDE (received_at, is_last, is_valid, kept),
       'invalid_date_or_equipment_hours' AS reject_reason
FROM judged_usage
WHERE is_last AND NOT is_valid
