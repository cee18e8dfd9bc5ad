-- classify_nhst_trends: reference statement of what the job returns (DuckDB, tables as views).
SELECT site_no, parameter_cd, yr_start, yr_end, tier, CASE WHEN tier > 0 THEN coalesce(CAST(sign(estf) AS INTEGER), 0) ELSE 0 END AS direction
FROM (SELECT *, CASE WHEN pvalf < 0.1 THEN 1 WHEN pvalf > 0.1 AND pvalf <= 0.3 THEN 2 ELSE 0 END AS tier
      FROM model_estimates)
