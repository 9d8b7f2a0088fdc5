SELECT project_id,
       count(*) AS contractor_count,
       first(contractor_id ORDER BY spend DESC, contractor_id) AS lead_contractor_id,
       max(share) AS lead_share,
       sum(share * share) AS concentration
FROM (
  SELECT project_id, contractor_id, sum(actual_cost_myr) AS spend,
         spend::DOUBLE / sum(spend) OVER (PARTITION BY project_id) AS share
  FROM loaded_costs
  WHERE contractor_id IS NOT NULL AND actual_cost_myr > 0
  GROUP BY project_id, contractor_id
)
GROUP BY project_id
