-- Every incident row, cleaned, and whether it is last, valid and so kept.
SELECT r.* REPLACE (
         parsed AS incident_date,
         if(isnan(medical_cost_myr), NULL, medical_cost_myr) AS medical_cost_myr),
       src_order = max(src_order) OVER (PARTITION BY incident_id) AS is_last,
       parsed IS NOT NULL
         AND NOT coalesce(lost_time_days < 0, false)
         AND NOT coalesce(r.medical_cost_myr < 0, false) AS is_valid,
       is_last AND is_valid AS kept
FROM safety_incidents r LEFT JOIN valid_dates ON spelling = r.incident_date
