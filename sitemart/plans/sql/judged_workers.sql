-- Every worker row, cleaned, and whether it is kept.
SELECT * REPLACE (coalesce(trade, 'General Worker') AS trade),
       src_order = max(src_order) OVER (PARTITION BY worker_id) AS kept
FROM workers
