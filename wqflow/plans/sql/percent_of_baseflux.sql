-- percent_of_baseflux: reference statement of what the job returns (DuckDB, tables as views).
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
  FROM pctb GROUP BY parameter_cd, iboot, component)
SELECT * FROM pct
