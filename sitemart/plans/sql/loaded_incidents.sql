-- Kept incidents with warehouse values.
SELECT * REPLACE (TRY_CAST(medical_cost_myr::VARCHAR AS DECIMAL(14,2)) AS medical_cost_myr),
       strftime(incident_date, '%Y%m%d')::INTEGER AS date_key
FROM judged_incidents
WHERE kept
