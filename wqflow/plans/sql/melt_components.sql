-- melt_components: reference statement of what the job returns (DuckDB, tables as views).
WITH comps AS (SELECT DISTINCT * FROM model_components)
SELECT site_no, parameter_cd, yr_start, yr_end, iboot, u.class, u.trend FROM comps c
CROSS JOIN LATERAL (VALUES ('WT', c.f_tc), ('CQTC', c.f_cqtc), ('QTC', c.f_qtc)) u(class, trend)
