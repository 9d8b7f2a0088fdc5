SELECT project_id, report_count, last_report_date,
       if(abs(slope) < 0.000001, 0, slope) AS pct_per_day,
       if(pct_per_day > 0, (100 - last_pct)::DOUBLE / pct_per_day, NULL) AS days_to_complete
FROM (
  SELECT project_id, count(*) AS report_count, max(report_date) AS last_report_date,
         last(actual_progress_pct ORDER BY report_date) AS last_pct,
         (count(*) * sum(x * y) - sum(x) * sum(y))
           / nullif(count(*) * sum(x * x) - sum(x) * sum(x), 0) / 100 AS slope
  FROM (SELECT *, (report_date - DATE '2025-01-01')::HUGEINT AS x,
               (actual_progress_pct * 100)::HUGEINT AS y
        FROM loaded_progress)
  GROUP BY project_id
)
