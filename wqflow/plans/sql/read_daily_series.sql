-- read_daily_series: reference statement of what the job returns (DuckDB, tables as views).
WITH series AS (
  SELECT site_no, obs_date, CASE WHEN flow_cfs >= 0 THEN flow_cfs END AS q, no3_mg_per_l, total_p_mg_per_l
  FROM daily_flow)
SELECT * FROM series
