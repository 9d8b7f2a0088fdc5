SELECT project_id, project_name,
       count(*) OVER (PARTITION BY project_name) AS namesakes,
       count(*) OVER (PARTITION BY lower(trim(regexp_replace(project_name, '\s+', ' ', 'g'))))
         AS lookalikes
FROM dim_project
QUALIFY lookalikes > 1
