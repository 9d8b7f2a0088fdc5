SELECT 'equipment_hours' AS audit_name, src_order, project_id, usage_date AS record_date,
       operating_hours AS bad_value,
       NOT is_last AS replaced
FROM judged_usage
WHERE operating_hours < 0 OR operating_hours > 24
