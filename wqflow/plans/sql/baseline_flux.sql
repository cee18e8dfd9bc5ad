-- baseline_flux: reference statement of what the job returns (DuckDB, tables as views).
WITH gareas AS (
  SELECT usgs_gage AS gage_id, max(drain_area_sq_mi) AS area_sq_mi FROM sites WHERE usgs_gage IS NOT NULL GROUP BY 1),
rows AS (
  SELECT b.site_no, b.parameter_cd, b.baseflux, a.area_sq_mi
  FROM (SELECT DISTINCT site_no, parameter_cd, baseflux FROM model_estimates
        WHERE yr_start = 1978 AND site_no IN (SELECT gage_id FROM gage_network)) b
  LEFT JOIN gareas a ON a.gage_id = b.site_no)
SELECT * FROM rows
UNION ALL
SELECT 'Total', parameter_cd, sum(baseflux), sum(area_sq_mi) FROM rows GROUP BY parameter_cd
