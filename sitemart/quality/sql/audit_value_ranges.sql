SELECT * FROM audit_progress_range
UNION ALL SELECT * FROM audit_negative_costs
UNION ALL SELECT * FROM audit_equipment_hours
