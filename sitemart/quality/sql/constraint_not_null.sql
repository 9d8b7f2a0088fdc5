SELECT source_name, column_name,
       count() FILTER (is_missing) AS all_violations,
       count() FILTER (is_missing AND kept) AS kept_violations,
       kept_violations > 0 AS blocks
FROM cell_faults
WHERE required
GROUP BY source_name, column_name
