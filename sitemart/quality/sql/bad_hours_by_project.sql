SELECT project_id, count(*) AS failed_rows
FROM judged_usage
WHERE operating_hours IS NULL OR operating_hours < 0 OR operating_hours > 24
GROUP BY project_id
