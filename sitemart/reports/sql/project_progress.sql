-- Kept progress of known projects, with the project's attributes.
SELECT r.*, project_name, project_type, budget_myr
FROM loaded_progress r JOIN dim_project p ON p.project_id IS NOT DISTINCT FROM r.project_id
