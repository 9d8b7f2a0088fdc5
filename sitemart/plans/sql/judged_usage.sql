-- Every usage row, cleaned, and whether it is last, valid and so kept.
SELECT r.* REPLACE (
         parsed AS usage_date,
         if(isnan(operating_hours), NULL, operating_hours) AS operating_hours,
         if(isnan(idle_hours), NULL, idle_hours) AS idle_hours,
         if(isnan(available_hours), NULL, available_hours) AS available_hours,
         if(isnan(fuel_consumed_litres), NULL, fuel_consumed_litres) AS fuel_consumed_litres,
         if(isnan(maintenance_cost_myr), NULL, maintenance_cost_myr) AS maintenance_cost_myr),
       src_order = max(src_order) OVER (PARTITION BY usage_id) AS is_last,
       parsed IS NOT NULL
         AND coalesce(r.operating_hours BETWEEN 0 AND 24, false)
         AND NOT coalesce(r.idle_hours < 0, false) AS is_valid,
       is_last AND is_valid AS kept
FROM equipment_usage r LEFT JOIN valid_dates ON spelling = r.usage_date
