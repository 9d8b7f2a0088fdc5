WITH exports AS (
  SELECT table_name AS export_name, built_rows AS row_count,
         [9, 9, 6, 7, 9, 7, 10, 11, 10, 10, 11][load_position] AS column_count
  FROM star_sizes
  UNION ALL
  SELECT table_name, row_count, if(table_name LIKE '%incidents%', 12, 10) FROM reject_sizes
)
SELECT export_name,
       if(aborted, NULL, row_count) AS row_count,
       if(aborted, NULL, column_count) AS column_count,
       if(aborted, NULL, (SELECT bool_and(passed) FROM quality_report)) AS gate_passed
FROM (SELECT *, (SELECT bool_or(blocks) FROM foreign_key_guard) AS aborted FROM exports)
