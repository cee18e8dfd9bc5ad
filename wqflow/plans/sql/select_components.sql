-- select_components: reference statement of what the job returns (DuckDB, tables as views).
WITH comps AS (SELECT DISTINCT * FROM model_components)
SELECT site_no, parameter_cd, yr_start, yr_end, iboot, f_tc AS wt, f_cqtc AS cqtc, f_qtc AS qtc FROM comps
WHERE yr_start = 1978 AND iboot >= 1 AND site_no IN (SELECT gage_id FROM gage_network) AND f_tc IS NOT NULL
