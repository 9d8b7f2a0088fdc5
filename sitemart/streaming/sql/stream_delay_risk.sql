SELECT * FROM vw_project_delay_risk
