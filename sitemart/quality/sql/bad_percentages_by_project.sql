SELECT project_id, count(*) AS failed_rows
FROM (SELECT project_id, unnest([planned_progress_pct, actual_progress_pct]) AS pct
      FROM judged_progress)
WHERE pct IS NULL OR pct < 0 OR pct > 100
GROUP BY project_id
