-- Every project row, cleaned, and whether it is kept.
SELECT p.* REPLACE (
         coalesce(project_name, 'Unknown Project') AS project_name,
         starts.parsed AS start_date,
         ends.parsed AS planned_end_date,
         if(isnan(budget_myr), NULL, budget_myr) AS budget_myr),
       src_order = max(src_order) OVER (PARTITION BY project_id) AS kept
FROM projects p
LEFT JOIN valid_dates starts ON starts.spelling = p.start_date
LEFT JOIN valid_dates ends ON ends.spelling = p.planned_end_date
