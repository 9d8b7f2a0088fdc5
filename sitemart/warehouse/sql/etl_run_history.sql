WITH events AS (
  SELECT * FROM run_events WHERE status IN ('SUCCESS', 'FAILED')
), closings AS (
  SELECT * FROM events
  QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY event_time DESC, event_id DESC) = 1
), last_of_kind AS (
  SELECT * FROM events
  QUALIFY row_number() OVER (
    PARTITION BY run_id, status ORDER BY event_time DESC, event_id DESC) = 1
), openings AS (
  SELECT run_id, min(event_time) AS started_at FROM run_events WHERE status = 'RUNNING' GROUP BY ALL
)
SELECT o.run_id, coalesce(c.status, 'RUNNING') AS status, started_at, c.event_time AS ended_at,
       s.source_rows, s.source_rows - s.rejected_rows AS accepted_rows, s.rejected_rows,
       TRY_CAST(if(s.source_rows = 0, 0 * s.rejected_rows,
                   round_even(s.rejected_rows * 1e6 / s.source_rows, 0) / 1e6) AS DECIMAL(8,6))
         AS reject_ratio,
       left(f.error_message, 2000) AS error_message
FROM openings o
LEFT JOIN closings c ON c.run_id = o.run_id
LEFT JOIN last_of_kind s ON s.run_id = o.run_id AND s.status = 'SUCCESS'
LEFT JOIN last_of_kind f ON f.run_id = o.run_id AND f.status = 'FAILED'
