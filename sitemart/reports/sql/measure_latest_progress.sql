SELECT project_id, year(report_date)::SMALLINT AS year, quarter(report_date)::SMALLINT AS quarter,
       max(actual_progress_pct) AS latest_actual_progress,
       last(actual_progress_pct ORDER BY report_date) AS closing_actual_progress
FROM loaded_progress
GROUP BY ALL
