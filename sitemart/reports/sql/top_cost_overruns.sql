SELECT project_id,
       (row_number() OVER (PARTITION BY project_id ORDER BY overrun_myr DESC, src_order))::INTEGER
         AS overrun_rank,
       cost_id, contractor_id, cost_category, cost_date, overrun_myr,
       overrun_myr::DOUBLE / sum(overrun_myr) OVER (PARTITION BY project_id) AS overrun_share
FROM (SELECT *, (actual_cost_myr - planned_cost_myr)::DECIMAL(18,2) AS overrun_myr
      FROM loaded_costs)
WHERE overrun_myr > 0
QUALIFY overrun_rank <= 10
