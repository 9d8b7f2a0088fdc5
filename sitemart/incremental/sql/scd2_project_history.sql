WITH observed AS (
  SELECT project_id, received_at, project_name, status, planned_end_date,
         TRY_CAST(budget_myr::VARCHAR AS DECIMAL(18,2)) AS budget_myr
  FROM judged_projects
  QUALIFY src_order = max(src_order) OVER (PARTITION BY project_id, received_at)
), openers AS (
  SELECT * FROM observed
  QUALIFY (project_name, status, planned_end_date, budget_myr) IS DISTINCT FROM
    lag((project_name, status, planned_end_date, budget_myr))
      OVER (PARTITION BY project_id ORDER BY received_at)
)
SELECT project_id, (row_number() OVER by_time)::INTEGER AS version_no,
       project_name, status, planned_end_date, budget_myr,
       received_at AS valid_from,
       lead(received_at) OVER by_time AS valid_to,
       valid_to IS NULL AS is_current
FROM openers
WINDOW by_time AS (PARTITION BY project_id ORDER BY received_at)
