-- The increment of every landing time that occurs in a source.
SELECT received_at,
       CASE WHEN received_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' THEN 1
            WHEN received_at < TIMESTAMPTZ '2025-07-01 00:00:00+00' THEN 2
            ELSE 3 END AS increment_no
FROM (SELECT DISTINCT received_at FROM judged_records)
