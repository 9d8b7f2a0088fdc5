-- The six rules under the default limits and under the tight ones.
WITH limits(profile, threshold, progress_min, progress_max, hours_min, hours_max) AS (
  VALUES ('default', 0.05, 0, 100, 0, 24), ('tight', 0.01, 5, 95, 1, 16)
), figures AS (
  SELECT limits.*, input_rows, accepted_rows, rejected_rows, reject_ratio,
         rejected_rows < threshold * greatest(input_rows, 1) AS few_rejects
  FROM limits JOIN batch_row_accounting ON source_name = 'total'
), counted AS (
  SELECT figures.*,
         (SELECT count(*) - count(DISTINCT (project_key, date_key)) FROM fact_project_progress)
           AS unique_project_date,
         (SELECT count(*)
          FROM (SELECT unnest([planned_progress_pct, actual_progress_pct]) AS pct
                FROM judged_progress WHERE kept)
          WHERE pct < progress_min OR pct > progress_max) AS progress_in_range,
         (SELECT count(*) FROM judged_costs
          WHERE kept AND least(planned_cost_myr, actual_cost_myr) < 0) AS costs_non_negative,
         (SELECT count(*) FROM judged_usage
          WHERE kept AND (operating_hours < hours_min OR operating_hours > hours_max))
           AS equipment_hours_in_range,
         (SELECT count(*)
          FROM (SELECT unnest([project_key, date_key]) AS key FROM fact_project_progress
                UNION ALL
                SELECT unnest([project_key, date_key, contractor_key]) FROM fact_project_costs
                UNION ALL
                SELECT unnest([project_key, date_key, equipment_key]) FROM fact_equipment_usage
                UNION ALL
                SELECT unnest([project_key, date_key, site_key, contractor_key])
                FROM fact_safety_incidents)
          WHERE key IS NULL) AS required_foreign_keys_present,
         if(few_rejects, 0, rejected_rows) AS reject_ratio_below_threshold
  FROM figures
), rules AS (
  SELECT *, if(rule_name = 'reject_ratio_below_threshold', few_rejects, failed_rows = 0) AS passed
  FROM counted UNPIVOT (failed_rows FOR rule_name IN (
    unique_project_date, progress_in_range, costs_non_negative, equipment_hours_in_range,
    required_foreign_keys_present, reject_ratio_below_threshold))
)
SELECT profile, rule_name, passed, failed_rows,
       input_rows, accepted_rows, rejected_rows, reject_ratio,
       bool_and(passed) OVER (PARTITION BY profile) AS report_passed
FROM rules
