SELECT date_trunc('month', incident_date)::DATE AS month_start,
       count(*) AS incident_count,
       count() FILTER (reportable) AS reportable_incidents,
       sum(coalesce(r.lost_time_days, 0))::BIGINT AS lost_time_days,
       sum(if(reportable, coalesce(r.lost_time_days, 0), 0))::BIGINT AS reportable_lost_days
FROM loaded_incidents r
GROUP BY ALL
