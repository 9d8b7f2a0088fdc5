SELECT source_name, column_name,
       count() FILTER (is_out_of_range) AS all_violations,
       count() FILTER (is_out_of_range AND kept) AS kept_violations,
       kept_violations > 0 AS blocks
FROM cell_faults
WHERE low IS NOT NULL
GROUP BY source_name, column_name
