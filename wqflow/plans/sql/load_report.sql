-- load_report: reference statement of what the job returns (DuckDB, tables as views).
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
racres AS (SELECT river, area_sq_mi, area_sq_mi * 640.0 AS area_acres FROM rareas),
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
  LEFT JOIN flow u ON u.site_no = g.upstream_gage AND u.water_year = g.water_year),
sw AS (
  SELECT river, water_year, parameter, load_kg AS value FROM rl
  UNION ALL
  SELECT 'Statewide', water_year, parameter, sum(load_kg) FROM rl GROUP BY water_year, parameter),
dl_load AS (
  SELECT r.river, y.water_year, p.parameter, s.value
  FROM (SELECT DISTINCT river FROM sw) r
  CROSS JOIN (SELECT DISTINCT parameter FROM sw) p
  CROSS JOIN (SELECT DISTINCT water_year FROM sw) y
  LEFT JOIN sw s ON s.river = r.river AND s.parameter = p.parameter AND s.water_year = y.water_year),
ps_load AS (
  SELECT river, parameter, period, avg(value) AS mean,
         stddev_pop(value) / sqrt(CAST(count(*) AS DOUBLE)) AS se, count(*) AS n_years
  FROM (SELECT *, CASE WHEN water_year BETWEEN 1980 AND 1996 THEN 'baseline'
                       WHEN water_year BETWEEN 2017 AND 2021 THEN 'study' END AS period FROM dl_load)
  WHERE period IS NOT NULL GROUP BY river, parameter, period),
c_load AS (
  SELECT coalesce(b.river, s.river) AS river, coalesce(b.parameter, s.parameter) AS parameter,
         b.mean AS baseline_mean, s.mean AS study_mean,
         CASE WHEN b.mean IS NOT NULL AND s.mean IS NOT NULL THEN s.mean - b.mean END AS change,
         CASE WHEN b.mean IS NOT NULL AND s.mean IS NOT NULL THEN sqrt(b.se * b.se + s.se * s.se) END AS se
  FROM (SELECT * FROM ps_load WHERE period = 'baseline') b
  FULL JOIN (SELECT * FROM ps_load WHERE period = 'study') s ON b.river = s.river AND b.parameter = s.parameter),
swy AS (
  SELECT r.river, r.water_year, r.parameter, CASE WHEN a.area_acres <> 0 THEN r.load_kg / a.area_acres END AS value
  FROM rl r LEFT JOIN racres a ON a.river = r.river
  UNION ALL
  SELECT 'Statewide', water_year, parameter,
         CASE WHEN (SELECT sum(area_acres) FROM racres WHERE river IN (SELECT river FROM rl)) <> 0
              THEN sum(load_kg) / (SELECT sum(area_acres) FROM racres WHERE river IN (SELECT river FROM rl)) END
  FROM rl GROUP BY water_year, parameter),
dl_yield AS (
  SELECT r.river, y.water_year, p.parameter, s.value
  FROM (SELECT DISTINCT river FROM swy) r
  CROSS JOIN (SELECT DISTINCT parameter FROM swy) p
  CROSS JOIN (SELECT DISTINCT water_year FROM swy) y
  LEFT JOIN swy s ON s.river = r.river AND s.parameter = p.parameter AND s.water_year = y.water_year),
ps_yield AS (
  SELECT river, parameter, period, avg(value) AS mean,
         stddev_pop(value) / sqrt(CAST(count(*) AS DOUBLE)) AS se, count(*) AS n_years
  FROM (SELECT *, CASE WHEN water_year BETWEEN 1980 AND 1996 THEN 'baseline'
                       WHEN water_year BETWEEN 2017 AND 2021 THEN 'study' END AS period FROM dl_yield)
  WHERE period IS NOT NULL GROUP BY river, parameter, period),
c_yield AS (
  SELECT coalesce(b.river, s.river) AS river, coalesce(b.parameter, s.parameter) AS parameter,
         b.mean AS baseline_mean, s.mean AS study_mean,
         CASE WHEN b.mean IS NOT NULL AND s.mean IS NOT NULL THEN s.mean - b.mean END AS change,
         CASE WHEN b.mean IS NOT NULL AND s.mean IS NOT NULL THEN sqrt(b.se * b.se + s.se * s.se) END AS se
  FROM (SELECT * FROM ps_yield WHERE period = 'baseline') b
  FULL JOIN (SELECT * FROM ps_yield WHERE period = 'study') s ON b.river = s.river AND b.parameter = s.parameter),
swf AS (
  SELECT river, water_year, 'flow' AS parameter, mean_flow AS value FROM rf
  UNION ALL
  SELECT 'Statewide', water_year, 'flow', sum(mean_flow) FROM rf GROUP BY water_year),
dl_flow AS (
  SELECT r.river, y.water_year, p.parameter, s.value
  FROM (SELECT DISTINCT river FROM swf) r
  CROSS JOIN (SELECT DISTINCT parameter FROM swf) p
  CROSS JOIN (SELECT DISTINCT water_year FROM swf) y
  LEFT JOIN swf s ON s.river = r.river AND s.parameter = p.parameter AND s.water_year = y.water_year),
ps_flow AS (
  SELECT river, parameter, period, avg(value) AS mean,
         stddev_pop(value) / sqrt(CAST(count(*) AS DOUBLE)) AS se, count(*) AS n_years
  FROM (SELECT *, CASE WHEN water_year BETWEEN 1980 AND 1996 THEN 'baseline'
                       WHEN water_year BETWEEN 2017 AND 2021 THEN 'study' END AS period FROM dl_flow)
  WHERE period IS NOT NULL GROUP BY river, parameter, period),
c_flow AS (
  SELECT coalesce(b.river, s.river) AS river, coalesce(b.parameter, s.parameter) AS parameter,
         b.mean AS baseline_mean, s.mean AS study_mean,
         CASE WHEN b.mean IS NOT NULL AND s.mean IS NOT NULL THEN s.mean - b.mean END AS change,
         CASE WHEN b.mean IS NOT NULL AND s.mean IS NOT NULL THEN sqrt(b.se * b.se + s.se * s.se) END AS se
  FROM (SELECT * FROM ps_flow WHERE period = 'baseline') b
  FULL JOIN (SELECT * FROM ps_flow WHERE period = 'study') s ON b.river = s.river AND b.parameter = s.parameter)
SELECT river, parameter, 'load' AS mode, baseline_mean * (1.0 / 0.45359237) AS baseline_mean, study_mean * (1.0 / 0.45359237) AS study_mean, change * (1.0 / 0.45359237) AS change, se * (1.0 / 0.45359237) AS se, CASE WHEN study_mean IS NOT NULL AND baseline_mean <> 0 THEN (study_mean - baseline_mean) / baseline_mean * 100.0 END AS pct FROM c_load
UNION ALL
SELECT river, parameter, 'yield' AS mode, baseline_mean * (1.0 / 0.45359237) AS baseline_mean, study_mean * (1.0 / 0.45359237) AS study_mean, change * (1.0 / 0.45359237) AS change, se * (1.0 / 0.45359237) AS se, CASE WHEN study_mean IS NOT NULL AND baseline_mean <> 0 THEN (study_mean - baseline_mean) / baseline_mean * 100.0 END AS pct FROM c_yield
UNION ALL
SELECT river, parameter, 'flow', baseline_mean, study_mean, change, se, CASE WHEN study_mean IS NOT NULL AND baseline_mean <> 0 THEN (study_mean - baseline_mean) / baseline_mean * 100.0 END FROM c_flow
