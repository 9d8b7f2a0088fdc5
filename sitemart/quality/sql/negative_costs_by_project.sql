SELECT project_id, count(*) AS failed_rows FROM audit_negative_costs GROUP BY project_id
