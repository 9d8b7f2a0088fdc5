SELECT incident_type,
       count(*) AS incident_count,
       count() FILTER (reportable) AS reportable_incidents,
       count() FILTER (lost_time_days > 0) AS lost_time_incidents
FROM loaded_incidents
GROUP BY incident_type
