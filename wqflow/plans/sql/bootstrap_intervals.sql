-- bootstrap_intervals: reference statement of what the job returns (DuckDB, tables as views).
WITH comps AS (SELECT DISTINCT * FROM model_components),
bl AS (
  SELECT site_no, parameter_cd, yr_start, yr_end, u.component, u.value FROM comps c
  CROSS JOIN LATERAL (VALUES ('WT', c.f_tc), ('CQTC', c.f_cqtc), ('QTC', c.f_qtc)) u(component, value)
  WHERE c.iboot >= 1)
SELECT site_no, parameter_cd, yr_start, yr_end, component, q[1] AS p05, q[2] AS p25, q[3] AS p50, q[4] AS p75, q[5] AS p95, n
FROM (SELECT site_no, parameter_cd, yr_start, yr_end, component, quantile_cont(value, [0.05, 0.25, 0.5, 0.75, 0.95]) AS q, count(value) AS n
      FROM bl WHERE value IS NOT NULL GROUP BY site_no, parameter_cd, yr_start, yr_end, component)
