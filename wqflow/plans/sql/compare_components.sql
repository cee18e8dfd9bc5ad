-- compare_components: reference statement of what the job returns (DuckDB, tables as views).
WITH comps1978 AS (SELECT DISTINCT * FROM model_components),
netcomps1978 AS (
  SELECT * FROM comps1978 WHERE yr_start = 1978 AND site_no IN (SELECT gage_id FROM gage_network)),
reps1978 AS (
  SELECT site_no, parameter_cd, yr_start, yr_end, iboot, CAST(row_number() OVER (PARTITION BY site_no, parameter_cd, yr_start, yr_end ORDER BY iboot) AS INTEGER) AS rep
  FROM (SELECT DISTINCT site_no, parameter_cd, yr_start, yr_end, iboot FROM netcomps1978 WHERE iboot >= 1)),
crows1978 AS (
  SELECT c.site_no, c.parameter_cd, r.rep, c.f_tc AS wt, c.f_cqtc AS cqtc, c.f_qtc AS qtc
  FROM netcomps1978 c JOIN reps1978 r USING (site_no, parameter_cd, yr_start, yr_end, iboot) WHERE c.iboot >= 1),
totals1978 AS (
  SELECT site_no, parameter_cd, rep, wt, cqtc, qtc, CAST(1 AS BIGINT) AS n_sites FROM crows1978
  UNION ALL
  SELECT '1', parameter_cd, rep, sum(wt), sum(cqtc), sum(qtc), count(DISTINCT site_no)
  FROM crows1978 GROUP BY parameter_cd, rep),
comps2008 AS (SELECT DISTINCT * FROM model_components),
netcomps2008 AS (
  SELECT * FROM comps2008 WHERE yr_start = 2008 AND site_no IN (SELECT gage_id FROM gage_network)),
reps2008 AS (
  SELECT site_no, parameter_cd, yr_start, yr_end, iboot, CAST(row_number() OVER (PARTITION BY site_no, parameter_cd, yr_start, yr_end ORDER BY iboot) AS INTEGER) AS rep
  FROM (SELECT DISTINCT site_no, parameter_cd, yr_start, yr_end, iboot FROM netcomps2008 WHERE iboot >= 1)),
crows2008 AS (
  SELECT c.site_no, c.parameter_cd, r.rep, c.f_tc AS wt, c.f_cqtc AS cqtc, c.f_qtc AS qtc
  FROM netcomps2008 c JOIN reps2008 r USING (site_no, parameter_cd, yr_start, yr_end, iboot) WHERE c.iboot >= 1),
totals2008 AS (
  SELECT site_no, parameter_cd, rep, wt, cqtc, qtc, CAST(1 AS BIGINT) AS n_sites FROM crows2008
  UNION ALL
  SELECT '1', parameter_cd, rep, sum(wt), sum(cqtc), sum(qtc), count(DISTINCT site_no)
  FROM crows2008 GROUP BY parameter_cd, rep),
tagged AS (
  SELECT *, '1978' AS period FROM totals1978 UNION ALL SELECT *, '2008' FROM totals2008),
fam AS (
  SELECT t.*, CASE WHEN parameter_cd IN ('00600', '00630', '00625') THEN 'nitrogen'
                   WHEN parameter_cd IN ('00665', '00666', '00667') THEN 'phosphorus' ELSE 'solids' END AS family
  FROM tagged t WHERE parameter_cd IN ('00600', '00630', '00625', '00665', '00666', '00667', '00530')),
cl AS (
  SELECT site_no, family, parameter_cd, period, u.component, u.value
  FROM (SELECT *, CASE WHEN family = 'solids' THEN 1000.0 ELSE 1.0 END AS scale FROM fam) f
  CROSS JOIN LATERAL (VALUES ('WT', f.wt / f.scale), ('CQTC', f.cqtc / f.scale), ('QTC', f.qtc / f.scale)) u(component, value))
SELECT site_no, family, parameter_cd, component, period, p05, p25, p50, p75, p95 FROM (SELECT site_no, family, parameter_cd, component, period, q[1] AS p05, q[2] AS p25, q[3] AS p50, q[4] AS p75, q[5] AS p95, n
FROM (SELECT site_no, family, parameter_cd, component, period, quantile_cont(value, [0.05, 0.25, 0.5, 0.75, 0.95]) AS q, count(value) AS n
      FROM cl WHERE value IS NOT NULL GROUP BY site_no, family, parameter_cd, component, period))
