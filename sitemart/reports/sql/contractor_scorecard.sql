SELECT f.contractor_id, contractor_name, safety_rating, worker_count,
       project_count, planned_cost_myr, actual_cost_myr,
       (actual_cost_myr - planned_cost_myr)::DOUBLE / nullif(planned_cost_myr, 0) AS overrun_ratio,
       rank() OVER (ORDER BY actual_cost_myr DESC) AS spend_rank,
       incident_count, reportable_incidents, lost_time_days
FROM dim_contractor f,
LATERAL (SELECT count(*) AS worker_count
         FROM dim_worker w WHERE w.contractor_id IS NOT DISTINCT FROM f.contractor_id),
LATERAL (SELECT count(DISTINCT project_id) AS project_count,
                coalesce(sum(c.planned_cost_myr), 0)::DECIMAL(28,2) AS planned_cost_myr,
                coalesce(sum(c.actual_cost_myr), 0)::DECIMAL(28,2) AS actual_cost_myr
         FROM loaded_costs c WHERE c.contractor_id IS NOT DISTINCT FROM f.contractor_id),
LATERAL (SELECT count(*) AS incident_count,
                count() FILTER (reportable) AS reportable_incidents,
                coalesce(sum(i.lost_time_days), 0)::BIGINT AS lost_time_days
         FROM loaded_incidents i WHERE i.contractor_id IS NOT DISTINCT FROM f.contractor_id)
