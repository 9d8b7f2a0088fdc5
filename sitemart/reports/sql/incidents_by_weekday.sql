SELECT year::INTEGER AS year, quarter::INTEGER AS quarter, day_of_week, is_weekend,
       count(*) AS incident_count,
       count() FILTER (reportable) AS reportable_incidents
FROM loaded_incidents JOIN dim_date USING (date_key)
GROUP BY ALL
