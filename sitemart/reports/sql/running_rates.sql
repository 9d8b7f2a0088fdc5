SELECT equipment_id,
       ((fuel // hours)::DECIMAL(30,0) * 0.001)::DECIMAL(28,2) AS litres_per_hour,
       ((maintenance // hours)::DECIMAL(30,0) * 0.001)::DECIMAL(28,2) AS maintenance_myr_per_hour
FROM (
  SELECT equipment_id,
         (sum(fuel_consumed_litres) * 100000)::HUGEINT AS fuel,
         (sum(maintenance_cost_myr) * 100000)::HUGEINT AS maintenance,
         nullif(sum(operating_hours) * 100, 0)::HUGEINT AS hours
  FROM loaded_usage
  GROUP BY equipment_id
)
