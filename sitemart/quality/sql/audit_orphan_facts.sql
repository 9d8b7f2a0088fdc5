SELECT * FROM (
  SELECT r.src_order, r.report_id, r.project_id, r.report_date AS report_date_text,
         p.project_key IS NULL AS missing_project,
         d.date_key IS NULL AS missing_date
  FROM daily_progress r
  JOIN judged_progress j USING (src_order)
  LEFT JOIN dim_project p ON p.project_id IS NOT DISTINCT FROM r.project_id
  LEFT JOIN dim_date d ON d.full_date = j.report_date
)
WHERE missing_project OR missing_date
