SELECT project_name, severity,
       count(*) AS incident_count,
       sum(lost_time_days)::BIGINT AS lost_time_days,
       sum(medical_cost_myr)::DECIMAL(28,2) AS medical_cost_myr,
       count() FILTER (reportable) AS reportable_incidents
FROM loaded_incidents r JOIN dim_project p ON p.project_id IS NOT DISTINCT FROM r.project_id
GROUP BY ALL
