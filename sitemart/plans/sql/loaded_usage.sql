-- Kept usage with warehouse values.
SELECT * REPLACE (
         TRY_CAST(operating_hours::VARCHAR AS DECIMAL(6,2)) AS operating_hours,
         TRY_CAST(idle_hours::VARCHAR AS DECIMAL(6,2)) AS idle_hours,
         TRY_CAST(available_hours::VARCHAR AS DECIMAL(6,2)) AS available_hours,
         TRY_CAST(fuel_consumed_litres::VARCHAR AS DECIMAL(12,2)) AS fuel_consumed_litres,
         TRY_CAST(maintenance_cost_myr::VARCHAR AS DECIMAL(14,2)) AS maintenance_cost_myr),
       CASE WHEN r.available_hours > 0
            THEN round_even(least(r.operating_hours / r.available_hours * 100, 100) * 100, 0) / 100
            ELSE 0 END::DECIMAL(6,2) AS utilization_pct,
       strftime(usage_date, '%Y%m%d')::INTEGER AS date_key
FROM judged_usage r
WHERE kept
