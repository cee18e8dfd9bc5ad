-- max_yield_trend: reference statement of what the job returns (DuckDB, tables as views).
WITH yt AS (
  SELECT e.site_no, e.parameter_cd, e.yr_start, e.yr_end,
         e.estf * (CASE WHEN s.drain_area_sq_mi <> 0 THEN 1e7 / s.drain_area_sq_mi END) AS estf, e.lowf * (CASE WHEN s.drain_area_sq_mi <> 0 THEN 1e7 / s.drain_area_sq_mi END) AS lowf, e.upf * (CASE WHEN s.drain_area_sq_mi <> 0 THEN 1e7 / s.drain_area_sq_mi END) AS upf, e.lowf50 * (CASE WHEN s.drain_area_sq_mi <> 0 THEN 1e7 / s.drain_area_sq_mi END) AS lowf50, e.upf50 * (CASE WHEN s.drain_area_sq_mi <> 0 THEN 1e7 / s.drain_area_sq_mi END) AS upf50, e.lowf95 * (CASE WHEN s.drain_area_sq_mi <> 0 THEN 1e7 / s.drain_area_sq_mi END) AS lowf95, e.upf95 * (CASE WHEN s.drain_area_sq_mi <> 0 THEN 1e7 / s.drain_area_sq_mi END) AS upf95,
         e.likefup, e.likefdown
  FROM model_estimates e JOIN sites s ON s.usgs_gage = e.site_no)
SELECT parameter_cd, yr_start, yr_end,
       greatest(max(CASE WHEN likefup > 0.1 THEN estf END), abs(min(CASE WHEN likefdown > 0.1 THEN estf END))) AS max_yield
FROM yt WHERE likefup > 0.1 OR likefdown > 0.1 GROUP BY parameter_cd, yr_start, yr_end
