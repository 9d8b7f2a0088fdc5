WITH RECURSIVE reaches(project_id, reached) AS (
  SELECT project_id, neighbour FROM project_links
  UNION
  SELECT r.project_id, neighbour FROM reaches r JOIN project_links l ON l.project_id = r.reached
), members AS (
  SELECT project_id, min(reached) AS group_id FROM reaches GROUP BY project_id
), sizes AS (
  SELECT group_id,
         count(DISTINCT project_id) AS group_projects,
         count(DISTINCT equipment_id) AS group_machines
  FROM members JOIN loaded_usage USING (project_id)
  GROUP BY group_id
)
SELECT project_id, group_id, group_projects, group_machines FROM members JOIN sizes USING (group_id)
