-- max_model_trend: reference statement of what the job returns (DuckDB, tables as views).
SELECT parameter_cd, max(abs(estc)) AS max_abs FROM model_estimates WHERE pvalc <= 0.1 GROUP BY parameter_cd
