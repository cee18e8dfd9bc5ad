-- normalise_trends: reference statement of what the job returns (DuckDB, tables as views).
SELECT e.site_no, e.parameter_cd, e.yr_start, e.yr_end,
       CASE WHEN e.estf IS NULL THEN NULL WHEN m.m IS NULL OR m.m = 0 THEN 0.0 ELSE e.estf / m.m END AS scaled
FROM model_estimates e LEFT JOIN (SELECT parameter_cd, yr_start, yr_end, max(abs(estf)) AS m FROM model_estimates
                                  WHERE pvalf <= 0.1 GROUP BY ALL) m USING (parameter_cd, yr_start, yr_end)
