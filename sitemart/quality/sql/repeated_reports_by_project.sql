SELECT project_id, count(report_date) - count(DISTINCT report_date) AS failed_rows
FROM judged_progress
GROUP BY project_id
HAVING failed_rows > 0
