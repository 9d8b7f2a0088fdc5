SELECT strftime(full_date, '%Y%m%d')::INTEGER AS date_key,
       full_date,
       day(full_date)::SMALLINT AS day,
       month(full_date)::SMALLINT AS month,
       monthname(full_date) AS month_name,
       quarter(full_date)::SMALLINT AS quarter,
       year(full_date)::SMALLINT AS year,
       weekofyear(full_date)::SMALLINT AS week_of_year,
       dayname(full_date) AS day_of_week,
       isodow(full_date) >= 6 AS is_weekend
FROM (
  SELECT report_date AS full_date FROM judged_progress
  UNION SELECT cost_date FROM judged_costs
  UNION SELECT usage_date FROM judged_usage
  UNION SELECT incident_date FROM judged_incidents
)
WHERE full_date IS NOT NULL
