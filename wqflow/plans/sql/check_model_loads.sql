-- check_model_loads: reference statement of what the job returns (DuckDB, tables as views).
WITH flow AS (
  SELECT site_no, obs_date, max(flow_cfs) AS q FROM daily_flow WHERE flow_cfs >= 0 AND obs_date IS NOT NULL GROUP BY ALL),
years AS (SELECT site_no, year(obs_date) AS year, count(*) AS flow_days, sum(q) AS total FROM flow GROUP BY ALL),
sampled AS (
  SELECT m.gage AS site_no, year(m.sample_date) AS year, m.parm_cd AS parameter_cd, count(*) AS n_samples,
         sum(m.value * f.q) AS carried, sum(f.q) AS q
  FROM {pivot_model_input} m JOIN flow f ON m.gage = f.site_no AND m.sample_date = f.obs_date GROUP BY ALL),
estimates AS (
  SELECT s.*, y.flow_days,
         CASE WHEN q <> 0 THEN total * carried / q * 2.44657152 / CASE WHEN parameter_cd = '01045' THEN 1000 ELSE 1 END END AS estimate_kg
  FROM sampled s JOIN years y USING (site_no, year))
SELECT e.site_no, CAST(e.year AS INTEGER) AS year, e.parameter_cd, n_samples, flow_days, estimate_kg, c.value AS model_kg,
       CASE WHEN c.value <> 0 THEN estimate_kg / c.value END AS ratio
FROM estimates e JOIN {correct_annual_loads} c
  ON e.site_no = c.site_no AND e.year = c.year AND e.parameter_cd = c.parameter_cd AND c.measure = 'kg' AND c.value IS NOT NULL
