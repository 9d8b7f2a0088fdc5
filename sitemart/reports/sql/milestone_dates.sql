SELECT project_id,
       max(completion_ratio) AS completion_ratio,
       min(report_date) FILTER (completion_ratio >= 0.25) AS reached_25_on,
       min(report_date) FILTER (completion_ratio >= 0.5) AS reached_50_on,
       min(report_date) FILTER (completion_ratio >= 0.75) AS reached_75_on,
       min(report_date) FILTER (completion_ratio >= 1) AS reached_100_on
FROM loaded_progress
GROUP BY project_id
