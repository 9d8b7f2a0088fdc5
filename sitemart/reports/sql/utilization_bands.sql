SELECT (floor(utilization_pct / 10) * 10)::INTEGER AS from_pct,
       count(*) AS usage_rows,
       sum(idle_hours)::DECIMAL(28,2) AS idle_hours
FROM loaded_usage
GROUP BY from_pct
