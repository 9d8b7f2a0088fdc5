SELECT usage_id, equipment_id, project_id, usage_date,
       fuel_consumed_litres::DOUBLE / nullif(operating_hours, 0) AS litres_per_hour,
       median(litres_per_hour) OVER (PARTITION BY equipment_id) AS usual_litres_per_hour,
       (litres_per_hour - usual_litres_per_hour) * operating_hours AS excess_litres
FROM loaded_usage
QUALIFY usual_litres_per_hour > 0 AND litres_per_hour > 2 * usual_litres_per_hour
