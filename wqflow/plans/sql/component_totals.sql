-- component_totals: reference statement of what the job returns (DuckDB, tables as views).
WITH comps AS (SELECT DISTINCT * FROM model_components),
netcomps AS (
  SELECT * FROM comps WHERE yr_start = 1978 AND site_no IN (SELECT gage_id FROM gage_network)),
reps AS (
  SELECT site_no, parameter_cd, yr_start, yr_end, iboot, CAST(row_number() OVER (PARTITION BY site_no, parameter_cd, yr_start, yr_end ORDER BY iboot) AS INTEGER) AS rep
  FROM (SELECT DISTINCT site_no, parameter_cd, yr_start, yr_end, iboot FROM netcomps WHERE iboot >= 1)),
crows AS (
  SELECT c.site_no, c.parameter_cd, r.rep, c.f_tc AS wt, c.f_cqtc AS cqtc, c.f_qtc AS qtc
  FROM netcomps c JOIN reps r USING (site_no, parameter_cd, yr_start, yr_end, iboot) WHERE c.iboot >= 1),
totals AS (
  SELECT site_no, parameter_cd, rep, wt, cqtc, qtc, CAST(1 AS BIGINT) AS n_sites FROM crows
  UNION ALL
  SELECT '1', parameter_cd, rep, sum(wt), sum(cqtc), sum(qtc), count(DISTINCT site_no)
  FROM crows GROUP BY parameter_cd, rep)
SELECT * FROM totals
