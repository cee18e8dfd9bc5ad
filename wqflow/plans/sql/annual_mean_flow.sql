-- annual_mean_flow: reference statement of what the job returns (DuckDB, tables as views).
WITH series AS (
  SELECT site_no, obs_date, CASE WHEN flow_cfs >= 0 THEN flow_cfs END AS q, no3_mg_per_l, total_p_mg_per_l
  FROM daily_flow),
flow AS (
  SELECT site_no, CAST(year(obs_date) + CASE WHEN month(obs_date) >= 10 THEN 1 ELSE 0 END AS INTEGER) AS water_year, avg(q) AS mean_flow, count(q) AS n_days FROM series GROUP BY ALL)
SELECT * FROM flow
