-- load_duration: reference statement of what the job returns (DuckDB, tables as views).
WITH days AS (
  SELECT site_no, flow_cfs, no3_mg_per_l, total_p_mg_per_l,
         100 * count(*) OVER (PARTITION BY site_no ORDER BY flow_cfs DESC) AS as_high,
         count(*) OVER (PARTITION BY site_no) AS n
  FROM daily_flow WHERE flow_cfs >= 0),
loads AS (
  SELECT site_no, 'no3' AS parameter, as_high, n, flow_cfs, flow_cfs * no3_mg_per_l * 2.44657152 AS load_kg FROM days
  UNION ALL
  SELECT site_no, 'total_p', as_high, n, flow_cfs, flow_cfs * total_p_mg_per_l * 2.44657152 FROM days),
zones AS (
  SELECT site_no, parameter,
         CASE WHEN as_high <= 10 * n THEN 'high' WHEN as_high <= 40 * n THEN 'moist' WHEN as_high <= 60 * n THEN 'mid'
              WHEN as_high <= 90 * n THEN 'dry' ELSE 'low' END AS zone,
         count(*) AS n_days, count(load_kg) AS n_loads, min(flow_cfs) AS min_flow, max(flow_cfs) AS max_flow,
         sum(load_kg) AS load_kg
  FROM loads GROUP BY ALL)
SELECT *, 100 * load_kg / nullif(sum(load_kg) OVER (PARTITION BY site_no, parameter), 0) AS load_share FROM zones
