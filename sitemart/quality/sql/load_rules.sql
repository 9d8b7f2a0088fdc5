-- What the warehouse demands of each column: a value, a length, a decimal type and a range.
SELECT * FROM (VALUES
  ('projects', 'project_id', true, 20, NULL, NULL, NULL, NULL),
  ('projects', 'project_name', true, 200, NULL, NULL, NULL, NULL),
  ('projects', 'project_type', true, 50, NULL, NULL, NULL, NULL),
  ('projects', 'status', true, 30, NULL, NULL, NULL, NULL),
  ('projects', 'start_date', true, NULL, NULL, NULL, NULL, NULL),
  ('projects', 'planned_end_date', true, NULL, NULL, NULL, NULL, NULL),
  ('projects', 'budget_myr', true, NULL, 18, 2, 0, NULL),
  ('projects', 'client_name', true, 150, NULL, NULL, NULL, NULL),
  ('sites', 'site_id', true, 20, NULL, NULL, NULL, NULL),
  ('sites', 'project_id', true, 20, NULL, NULL, NULL, NULL),
  ('sites', 'site_name', true, 200, NULL, NULL, NULL, NULL),
  ('sites', 'city', true, 80, NULL, NULL, NULL, NULL),
  ('sites', 'state', true, 80, NULL, NULL, NULL, NULL),
  ('sites', 'latitude', false, NULL, 10, 7, NULL, NULL),
  ('sites', 'longitude', false, NULL, 10, 7, NULL, NULL),
  ('sites', 'site_area_hectares', false, NULL, 12, 2, NULL, NULL),
  ('contractors', 'contractor_id', true, 20, NULL, NULL, NULL, NULL),
  ('contractors', 'contractor_name', true, 200, NULL, NULL, NULL, NULL),
  ('contractors', 'specialization', false, 100, NULL, NULL, NULL, NULL),
  ('contractors', 'cidb_grade', false, 10, NULL, NULL, NULL, NULL),
  ('contractors', 'safety_rating', false, NULL, 5, 2, 0, 100),
  ('workers', 'worker_id', true, 20, NULL, NULL, NULL, NULL),
  ('workers', 'worker_name', true, 150, NULL, NULL, NULL, NULL),
  ('workers', 'contractor_id', true, 20, NULL, NULL, NULL, NULL),
  ('workers', 'trade', true, 80, NULL, NULL, NULL, NULL),
  ('workers', 'skill_level', false, 40, NULL, NULL, NULL, NULL),
  ('workers', 'employment_type', false, 40, NULL, NULL, NULL, NULL),
  ('equipment', 'equipment_id', true, 20, NULL, NULL, NULL, NULL),
  ('equipment', 'equipment_name', true, 150, NULL, NULL, NULL, NULL),
  ('equipment', 'equipment_type', true, 80, NULL, NULL, NULL, NULL),
  ('equipment', 'manufacturer', false, 80, NULL, NULL, NULL, NULL),
  ('equipment', 'model', false, 50, NULL, NULL, NULL, NULL),
  ('equipment', 'ownership_type', false, 30, NULL, NULL, NULL, NULL),
  ('equipment', 'status', false, 30, NULL, NULL, NULL, NULL),
  ('equipment', 'hourly_rate_myr', false, NULL, 12, 2, 0, NULL),
  ('materials', 'material_id', true, 20, NULL, NULL, NULL, NULL),
  ('materials', 'material_name', true, 160, NULL, NULL, NULL, NULL),
  ('materials', 'category', false, 80, NULL, NULL, NULL, NULL),
  ('materials', 'unit', true, 30, NULL, NULL, NULL, NULL),
  ('materials', 'unit_cost_myr', false, NULL, 14, 2, 0, NULL),
  ('materials', 'supplier_name', false, 160, NULL, NULL, NULL, NULL),
  ('daily_progress', 'planned_progress_pct', true, NULL, 6, 2, 0, 100),
  ('daily_progress', 'actual_progress_pct', true, NULL, 6, 2, 0, 100),
  ('daily_progress', 'work_completed_qty', true, NULL, 14, 2, NULL, NULL),
  ('daily_progress', 'workers_on_site', true, NULL, NULL, NULL, 0, NULL),
  ('daily_progress', 'weather', false, 30, NULL, NULL, NULL, NULL),
  ('daily_progress', 'delay_hours', true, NULL, 8, 2, 0, NULL),
  ('project_costs', 'cost_category', true, 50, NULL, NULL, NULL, NULL),
  ('project_costs', 'planned_cost_myr', true, NULL, 18, 2, 0, NULL),
  ('project_costs', 'actual_cost_myr', true, NULL, 18, 2, 0, NULL),
  ('project_costs', 'quantity', true, NULL, 16, 2, 0, NULL),
  ('equipment_usage', 'operating_hours', true, NULL, 6, 2, 0, 24),
  ('equipment_usage', 'idle_hours', true, NULL, 6, 2, 0, 24),
  ('equipment_usage', 'available_hours', true, NULL, 6, 2, 0, 24),
  ('equipment_usage', 'fuel_consumed_litres', true, NULL, 12, 2, 0, NULL),
  ('equipment_usage', 'maintenance_cost_myr', true, NULL, 14, 2, 0, NULL),
  ('safety_incidents', 'incident_type', true, 80, NULL, NULL, NULL, NULL),
  ('safety_incidents', 'severity', true, 30, NULL, NULL, NULL, NULL),
  ('safety_incidents', 'lost_time_days', true, NULL, NULL, NULL, 0, NULL),
  ('safety_incidents', 'medical_cost_myr', true, NULL, 14, 2, 0, NULL),
  ('safety_incidents', 'reportable', true, NULL, NULL, NULL, NULL, NULL)
) rules(source_name, column_name, required, max_length, digits, places, low, high)
