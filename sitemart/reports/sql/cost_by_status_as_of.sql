SELECT project_id, project_known, status_then,
       count(*) AS cost_rows,
       min(cost_date) AS first_cost_date,
       max(cost_date) AS last_cost_date,
       sum(actual_cost_myr)::DECIMAL(28,2) AS actual_cost_myr
FROM (
  SELECT c.*, p.src_order IS NOT NULL AS project_known, p.status AS status_then
  FROM loaded_costs c
  LEFT JOIN projects p
    ON p.project_id IS NOT DISTINCT FROM c.project_id
   AND epoch_us(p.received_at) < epoch_us((c.cost_date + 1)::TIMESTAMP)
  QUALIFY row_number() OVER (
    PARTITION BY c.src_order ORDER BY p.received_at DESC, p.src_order DESC) = 1
)
GROUP BY ALL
