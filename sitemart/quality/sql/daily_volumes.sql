SELECT full_date,
       (SELECT count(*) FROM judged_progress WHERE report_date = full_date) AS daily_progress_rows,
       (SELECT count(*) FROM judged_costs WHERE cost_date = full_date) AS project_costs_rows,
       (SELECT count(*) FROM judged_usage WHERE usage_date = full_date) AS equipment_usage_rows,
       (SELECT count(*) FROM judged_incidents WHERE incident_date = full_date)
         AS safety_incidents_rows
FROM dim_date
