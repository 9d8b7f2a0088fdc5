WITH counted AS (
  SELECT 'projects' AS source_name, count(*) AS input_rows, 0::BIGINT AS rejected_rows,
         count() FILTER (kept) AS kept_rows
  FROM judged_projects
  UNION ALL SELECT 'sites', count(*), 0, count() FILTER (kept) FROM judged_sites
  UNION ALL SELECT 'contractors', count(*), 0, count() FILTER (kept) FROM judged_contractors
  UNION ALL SELECT 'workers', count(*), 0, count() FILTER (kept) FROM judged_workers
  UNION ALL SELECT 'equipment', count(*), 0, count() FILTER (kept) FROM judged_equipment
  UNION ALL SELECT 'materials', count(*), 0, count() FILTER (kept) FROM judged_materials
  UNION ALL
  SELECT 'daily_progress', count(*), count() FILTER (is_last AND NOT kept), count() FILTER (kept)
  FROM judged_progress
  UNION ALL
  SELECT 'project_costs', count(*), count() FILTER (is_last AND NOT kept), count() FILTER (kept)
  FROM judged_costs
  UNION ALL
  SELECT 'equipment_usage', count(*), count() FILTER (is_last AND NOT kept), count() FILTER (kept)
  FROM judged_usage
  UNION ALL
  SELECT 'safety_incidents', count(*), count() FILTER (is_last AND NOT kept), count() FILTER (kept)
  FROM judged_incidents
), totalled AS (
  SELECT * FROM counted
  UNION ALL
  SELECT 'total', sum(input_rows)::BIGINT, sum(rejected_rows)::BIGINT, sum(kept_rows)::BIGINT
  FROM counted
)
SELECT source_name, input_rows,
       input_rows - rejected_rows - kept_rows AS replaced_rows,
       rejected_rows, kept_rows,
       input_rows - rejected_rows AS accepted_rows,
       (round_even(rejected_rows * 1e6 / greatest(input_rows, 1), 0) / 1e6)::DECIMAL(8,6)
         AS reject_ratio
FROM totalled
