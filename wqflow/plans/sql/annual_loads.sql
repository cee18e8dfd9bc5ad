-- annual_loads: reference statement of what the job returns (DuckDB, tables as views).
WITH series AS (
  SELECT site_no, obs_date, CASE WHEN flow_cfs >= 0 THEN flow_cfs END AS q, no3_mg_per_l, total_p_mg_per_l
  FROM daily_flow),
dl AS (
  SELECT site_no, obs_date, CAST(year(obs_date) + CASE WHEN month(obs_date) >= 10 THEN 1 ELSE 0 END AS INTEGER) AS water_year, 'no3' AS parameter, q * no3_mg_per_l * 2.44657152 AS load_kg FROM series
  UNION ALL
  SELECT site_no, obs_date, CAST(year(obs_date) + CASE WHEN month(obs_date) >= 10 THEN 1 ELSE 0 END AS INTEGER), 'total_p', q * total_p_mg_per_l * 2.44657152 FROM series),
annual AS (
  SELECT site_no, water_year, parameter, sum(load_kg) AS load_kg, count(load_kg) AS n_days FROM dl GROUP BY ALL)
SELECT * FROM annual
