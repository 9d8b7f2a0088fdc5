-- The second run differs only in its threshold, which is that of the tight limits.
WITH gates AS (
  SELECT run_no,
         string_agg(rule_name, ', ' ORDER BY rule_name = 'reject_ratio_below_threshold')
           FILTER (NOT passed) AS broken
  FROM (
    SELECT 1 AS run_no, rule_name, passed FROM quality_report
    UNION ALL
    SELECT 2, rule_name, passed FROM gate_verdicts
    WHERE (profile = 'tight') = (rule_name = 'reject_ratio_below_threshold')
  )
  GROUP BY run_no
), runs AS (
  SELECT run_no, broken,
         if(broken IS NOT NULL AND first_failure IS DISTINCT FROM 'foreign_key',
            'quality_gate', first_failure) AS failed_at
  FROM (SELECT *, (SELECT failed_at FROM load_outcome) AS first_failure FROM gates)
)
SELECT run_no,
       if(failed_at IS NULL, 'SUCCESS', 'FAILED') AS run_status,
       failed_at,
       if(failed_at = 'quality_gate', broken, NULL) AS failed_rules,
       failed_at IS DISTINCT FROM 'foreign_key' AS report_written,
       max(run_no) FILTER (failed_at IS NULL) OVER (ORDER BY run_no) AS live_run_no,
       if(live_run_no IS NULL, 0, (SELECT sum(built_rows) FROM star_sizes))::BIGINT AS live_rows
FROM runs
