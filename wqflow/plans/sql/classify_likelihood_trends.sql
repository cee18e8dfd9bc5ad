-- classify_likelihood_trends: reference statement of what the job returns (DuckDB, tables as views).
SELECT site_no, parameter_cd, yr_start, yr_end,
       CASE WHEN likefup > 0.85 THEN 1 WHEN likefup >= 0.7 AND likefup < 0.85 THEN 2 ELSE 0 END AS up_tier,
       CASE WHEN likefdown > 0.85 THEN 1 WHEN likefdown >= 0.7 AND likefdown < 0.85 THEN 2 ELSE 0 END AS down_tier
FROM model_estimates
