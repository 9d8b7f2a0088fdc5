SELECT profile AS limits, bool_and(passed) AS passed,
       string_agg(rule_name, ', ' ORDER BY list_position(
         ['unique_project_date', 'progress_in_range', 'costs_non_negative',
          'equipment_hours_in_range', 'required_foreign_keys_present',
          'reject_ratio_below_threshold'], rule_name)) FILTER (NOT passed) AS failed_rules
FROM gate_verdicts
GROUP BY profile
