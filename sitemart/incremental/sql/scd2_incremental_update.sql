SELECT history.*, opened.increment_no AS opened_increment, closed.increment_no AS closed_increment
FROM scd2_project_history history
JOIN landing_increments opened ON opened.received_at = valid_from
LEFT JOIN landing_increments closed ON closed.received_at = valid_to
