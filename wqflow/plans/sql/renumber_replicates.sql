-- renumber_replicates: reference statement of what the job returns (DuckDB, tables as views).
WITH comps AS (SELECT DISTINCT * FROM model_components)
SELECT site_no, parameter_cd, yr_start, yr_end, iboot, CAST(row_number() OVER w AS INTEGER) AS rep, CAST(count(*) OVER (PARTITION BY site_no, parameter_cd, yr_start, yr_end) AS INTEGER) AS n_reps
FROM (SELECT DISTINCT site_no, parameter_cd, yr_start, yr_end, iboot FROM comps WHERE iboot >= 1)
WINDOW w AS (PARTITION BY site_no, parameter_cd, yr_start, yr_end ORDER BY iboot)
