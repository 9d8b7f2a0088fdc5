WITH dated AS (
  SELECT project_id, actual_cost_myr,
         if(c.cost_date <= (SELECT timezone('UTC', max(received_at)::TIMESTAMPTZ) FROM project_costs),
            c.cost_date, NULL) AS cost_date
  FROM loaded_costs c
)
SELECT project_id, last_cost_date, remaining_myr, myr_per_day,
       if(remaining_myr < 0, 0, remaining_myr)::DOUBLE / nullif(myr_per_day, 0) AS runway_days,
       runway_days < planned_end_date - last_cost_date AS runs_short
FROM (
  SELECT p.project_id, planned_end_date, last_cost_date,
         (any_value(budget_myr) - coalesce(sum(actual_cost_myr), 0))::DECIMAL(28,2)
           AS remaining_myr,
         (sum(actual_cost_myr) FILTER (cost_date > last_cost_date - 90))::DOUBLE
           / least(last_cost_date - min(cost_date) + 1, 90) AS myr_per_day
  FROM (SELECT *, max(cost_date) OVER (PARTITION BY project_id) AS last_cost_date FROM dated) c
  JOIN dim_project p ON p.project_id IS NOT DISTINCT FROM c.project_id
  GROUP BY p.project_id, planned_end_date, last_cost_date
)
