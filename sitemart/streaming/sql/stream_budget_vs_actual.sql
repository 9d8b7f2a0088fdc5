SELECT * FROM vw_budget_vs_actual
