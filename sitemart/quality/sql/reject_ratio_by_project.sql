SELECT project_id,
       count(*) AS input_rows,
       count() FILTER (is_last AND NOT is_valid) AS rejected_rows,
       (round_even(rejected_rows * 1e6 / input_rows, 0) / 1e6)::DECIMAL(8,6) AS reject_ratio,
       rejected_rows * 20 < input_rows AS passed
FROM (
  SELECT project_id, is_last, is_valid FROM judged_progress
  UNION ALL SELECT project_id, is_last, is_valid FROM judged_costs
  UNION ALL SELECT project_id, is_last, is_valid FROM judged_usage
  UNION ALL SELECT project_id, is_last, is_valid FROM judged_incidents
)
GROUP BY project_id
