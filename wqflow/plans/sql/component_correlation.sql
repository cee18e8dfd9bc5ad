-- component_correlation: reference statement of what the job returns (DuckDB, tables as views).
WITH comps AS (SELECT DISTINCT * FROM model_components),
netcomps AS (
  SELECT * FROM comps WHERE yr_start = 1978 AND site_no IN (SELECT gage_id FROM gage_network)),
pctb AS (
  SELECT c.site_no, c.parameter_cd, c.iboot, e.baseflux, u.component, u.value
  FROM netcomps c
  LEFT JOIN (SELECT DISTINCT site_no, parameter_cd, yr_start, yr_end, baseflux FROM model_estimates) e
    USING (site_no, parameter_cd, yr_start, yr_end)
  CROSS JOIN LATERAL (VALUES ('WT', c.f_tc), ('CQTC', c.f_cqtc), ('QTC', c.f_qtc)) u(component, value)),
pct AS (
  SELECT site_no, parameter_cd, iboot, component,
         CASE WHEN baseflux IS NOT NULL AND baseflux <> 0 THEN value * 100.0 / baseflux END AS percent
  FROM pctb
  UNION ALL
  SELECT 'Total', parameter_cd, iboot, component,
         CASE WHEN sum(CASE WHEN value IS NOT NULL AND baseflux IS NOT NULL THEN baseflux END) <> 0
              THEN sum(CASE WHEN value IS NOT NULL AND baseflux IS NOT NULL THEN value END) * 100.0
                   / sum(CASE WHEN value IS NOT NULL AND baseflux IS NOT NULL THEN baseflux END) END
  FROM pctb GROUP BY parameter_cd, iboot, component),
m AS (
  SELECT site_no, parameter_cd, avg(percent) AS m FROM pct
  WHERE site_no <> 'Total' AND component = 'CQTC' AND iboot >= 1
    AND parameter_cd IN ('00600', '00630', '00625', '00610', '00665', '00666', '00667', '00530', '99220')
  GROUP BY ALL HAVING avg(percent) IS NOT NULL),
codes AS (SELECT unnest(['00600', '00630', '00625', '00610', '00665', '00666', '00667', '00530', '99220']) AS p)
SELECT c1.p AS p1, c2.p AS p2, CASE WHEN n_sites >= 2 AND sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS r, coalesce(n_sites, 0) AS n_sites
FROM codes c1 JOIN codes c2 ON c1.p < c2.p LEFT JOIN (SELECT a.parameter_cd AS p1, b.parameter_cd AS p2, regr_sxy(b.m, a.m) AS sxy, regr_sxx(b.m, a.m) AS sxx,
             regr_syy(b.m, a.m) AS syy, count(*) AS n_sites
      FROM m a JOIN m b ON a.site_no = b.site_no AND a.parameter_cd < b.parameter_cd GROUP BY ALL) s ON s.p1 = c1.p AND s.p2 = c2.p
