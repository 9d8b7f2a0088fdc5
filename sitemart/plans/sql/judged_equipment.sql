-- Every machine row, cleaned, and whether it is kept.
SELECT * REPLACE (
         coalesce(status, 'Available') AS status,
         if(isnan(hourly_rate_myr), NULL, hourly_rate_myr) AS hourly_rate_myr),
       src_order = max(src_order) OVER (PARTITION BY equipment_id) AS kept
FROM equipment
