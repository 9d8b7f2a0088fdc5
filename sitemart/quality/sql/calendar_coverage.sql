SELECT year, month, count(*) AS known_days,
       day(last_day(make_date(year, month, 1))) - count(*) AS absent_days
FROM dim_date
GROUP BY year, month
