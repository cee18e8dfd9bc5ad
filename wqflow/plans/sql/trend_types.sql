-- trend_types: reference statement of what the job returns (DuckDB, tables as views).
WITH comps AS (SELECT DISTINCT * FROM model_components)
SELECT e.parameter_cd, e.yr_start, e.yr_end, e.gfn_class, CAST(sign(c.f_tc) AS INTEGER) AS sign,
       count(DISTINCT e.site_no) AS n_sites
FROM model_estimates e JOIN (SELECT * FROM comps WHERE iboot = 0) c USING (site_no, parameter_cd, yr_start, yr_end)
GROUP BY ALL
