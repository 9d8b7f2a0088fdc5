SELECT p.project_id, project_name, r.* EXCLUDE (project_id)
FROM daily_delay_risk r JOIN dim_project p ON p.project_id IS NOT DISTINCT FROM r.project_id
QUALIFY assessment_date = max(assessment_date) OVER (PARTITION BY project_key)
