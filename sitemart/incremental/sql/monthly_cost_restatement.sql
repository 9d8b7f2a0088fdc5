WITH earlier AS (
  SELECT * FROM judged_costs
  WHERE received_at < TIMESTAMPTZ '2025-07-01 00:00:00+00'
  QUALIFY src_order = max(src_order) OVER (PARTITION BY cost_id)
), entries AS (
  SELECT project_id, cost_date, TRY_CAST(actual_cost_myr::VARCHAR AS DECIMAL(18,2)) AS amount,
         true AS is_earlier
  FROM earlier
  WHERE is_valid
  UNION ALL
  SELECT project_id, cost_date, actual_cost_myr, false FROM loaded_costs
), months AS (
  SELECT project_id, date_trunc('month', cost_date)::DATE AS month_start,
         count() FILTER (is_earlier) AS rows_before,
         count() FILTER (NOT is_earlier) AS rows_after,
         coalesce(sum(amount) FILTER (is_earlier), 0)::DECIMAL(28,2) AS actual_before_myr,
         coalesce(sum(amount) FILTER (NOT is_earlier), 0)::DECIMAL(28,2) AS actual_after_myr
  FROM entries
  GROUP BY ALL
)
SELECT project_id, month_start,
       CASE 0 WHEN rows_before THEN 'added' WHEN rows_after THEN 'removed' ELSE 'changed' END
         AS change_type,
       rows_before, rows_after, actual_before_myr, actual_after_myr
FROM months
WHERE (rows_before, actual_before_myr) <> (rows_after, actual_after_myr)
