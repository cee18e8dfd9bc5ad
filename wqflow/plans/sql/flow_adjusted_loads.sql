-- flow_adjusted_loads: reference statement of what the job returns (DuckDB, tables as views).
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
flow AS (
  SELECT site_no, CAST(year(obs_date) + CASE WHEN month(obs_date) >= 10 THEN 1 ELSE 0 END AS INTEGER) AS water_year, avg(q) AS mean_flow, count(q) AS n_days FROM series GROUP BY ALL),
rf_members AS (
  SELECT gage_id, river || ' ' || location AS river, scale_factor, upstream_gage FROM gage_network
  WHERE NOT coalesce(nested, false) AND gage_id IN (SELECT site_no FROM flow)),
rf_grid AS (
  SELECT m.*, y.water_year FROM rf_members m
  CROSS JOIN (SELECT DISTINCT water_year FROM flow) y ),
rf AS (
  SELECT g.river, g.gage_id, g.water_year, CASE WHEN g.upstream_gage IS NOT NULL THEN (a.mean_flow - u.mean_flow) * g.scale_factor ELSE a.mean_flow * g.scale_factor END AS mean_flow
  FROM rf_grid g
  LEFT JOIN flow a ON a.site_no = g.gage_id AND a.water_year = g.water_year
  LEFT JOIN flow u ON u.site_no = g.upstream_gage AND u.water_year = g.water_year)
SELECT r.river, r.water_year, r.parameter, f.network_flow,
       CASE WHEN f.network_flow <> 0 THEN r.load_kg / f.network_flow END AS adjusted
FROM rl r LEFT JOIN (SELECT water_year, sum(mean_flow) AS network_flow FROM rf GROUP BY water_year) f
  ON f.water_year = r.water_year
