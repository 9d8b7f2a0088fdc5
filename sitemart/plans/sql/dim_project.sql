SELECT (row_number() OVER (ORDER BY project_id NULLS LAST))::INTEGER AS project_key,
       project_id, project_name, project_type, status, start_date, planned_end_date,
       TRY_CAST(budget_myr::VARCHAR AS DECIMAL(18,2)) AS budget_myr,
       client_name
FROM judged_projects
WHERE kept
