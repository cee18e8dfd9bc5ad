-- basin_yields: reference statement of what the job returns (DuckDB, tables as views).
WITH series AS (
  SELECT site_no, obs_date, CASE WHEN flow_cfs >= 0 THEN flow_cfs END AS q, no3_mg_per_l, total_p_mg_per_l
  FROM daily_flow),
dl AS (
  SELECT site_no, obs_date, CAST(year(obs_date) + CASE WHEN month(obs_date) >= 10 THEN 1 ELSE 0 END AS INTEGER) AS water_year, 'no3' AS parameter, q * no3_mg_per_l * 2.44657152 AS load_kg FROM series
  UNION ALL
  SELECT site_no, obs_date, CAST(year(obs_date) + CASE WHEN month(obs_date) >= 10 THEN 1 ELSE 0 END AS INTEGER), 'total_p', q * total_p_mg_per_l * 2.44657152 FROM series),
annual AS (
  SELECT site_no, water_year, parameter, sum(load_kg) AS load_kg, count(load_kg) AS n_days FROM dl GROUP BY ALL),
rl_members AS (
  SELECT gage_id, river || ' ' || location AS river, scale_factor, upstream_gage FROM gage_network
  WHERE NOT coalesce(nested, false) AND gage_id IN (SELECT site_no FROM annual)),
rl_grid AS (
  SELECT m.*, y.water_year, p.parameter FROM rl_members m
  CROSS JOIN (SELECT DISTINCT water_year FROM annual) y CROSS JOIN (SELECT DISTINCT parameter FROM annual) p),
rl AS (
  SELECT g.river, g.gage_id, g.water_year, g.parameter, CASE WHEN g.upstream_gage IS NOT NULL THEN (a.load_kg - u.load_kg) * g.scale_factor ELSE a.load_kg * g.scale_factor END AS load_kg
  FROM rl_grid g
  LEFT JOIN annual a ON a.site_no = g.gage_id AND a.water_year = g.water_year AND a.parameter = g.parameter
  LEFT JOIN annual u ON u.site_no = g.upstream_gage AND u.water_year = g.water_year AND u.parameter = g.parameter),
gareas AS (
  SELECT usgs_gage AS gage_id, max(drain_area_sq_mi) AS area_sq_mi FROM sites WHERE usgs_gage IS NOT NULL GROUP BY 1),
rareas AS (
  SELECT m.river || ' ' || m.location AS river,
         CASE WHEN m.upstream_gage IS NOT NULL THEN (a.area_sq_mi - u.area_sq_mi) * m.scale_factor
              ELSE a.area_sq_mi * m.scale_factor END AS area_sq_mi
  FROM gage_network m
  LEFT JOIN gareas a ON a.gage_id = m.gage_id LEFT JOIN gareas u ON u.gage_id = m.upstream_gage
  WHERE NOT coalesce(m.nested, false)),
racres AS (SELECT river, area_sq_mi, area_sq_mi * 640.0 AS area_acres FROM rareas)
SELECT r.river, r.water_year, r.parameter, a.area_acres,
       CASE WHEN a.area_acres <> 0 THEN r.load_kg / a.area_acres END AS yield_kg_per_acre
FROM rl r LEFT JOIN racres a ON a.river = r.river
