-- The first check that stops a load with default settings, or null.
SELECT CASE
  WHEN (SELECT bool_or(blocks) FROM foreign_key_guard) THEN 'foreign_key'
  WHEN (SELECT NOT bool_and(passed) FROM quality_report) THEN 'quality_gate'
  WHEN (SELECT bool_or(blocks) FROM constraint_not_null)
    OR (SELECT bool_or(blocks) FROM constraint_check)
    OR (SELECT bool_or(blocks) FROM constraint_type_fit)
    OR (SELECT bool_or(blocks) FROM constraint_unique) THEN 'constraint'
END AS failed_at
