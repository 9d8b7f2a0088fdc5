-- Pairs of projects that share a machine, each project with itself too. For small data only.
WITH assigned AS (
  SELECT DISTINCT project_id, equipment_id FROM loaded_usage WHERE project_id IS NOT NULL
)
SELECT DISTINCT a.project_id AS project_id, b.project_id AS neighbour
FROM assigned a JOIN assigned b USING (equipment_id)
