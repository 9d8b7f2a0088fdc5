SELECT 'projects' AS source_name, 'project_name' AS column_name, count(*) AS row_count,
       'Unknown Project' AS default_value, count(*) - count(project_name) AS filled_rows
FROM projects
UNION ALL
SELECT 'workers', 'trade', count(*), 'General Worker', count(*) - count(trade) FROM workers
UNION ALL
SELECT 'equipment', 'status', count(*), 'Available', count(*) - count(status) FROM equipment
UNION ALL
SELECT 'daily_progress', 'weather', count(*), 'Unknown', count(*) - count(weather)
FROM daily_progress
