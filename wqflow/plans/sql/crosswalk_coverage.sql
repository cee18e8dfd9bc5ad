-- crosswalk_coverage: reference statement of what the job returns (DuckDB, tables as views).
SELECT parm_cd, parm_cd IN (SELECT parm_cd FROM crosswalk) AS translatable, count(*) AS n_rows
FROM nwis_samples WHERE parm_cd IS NOT NULL GROUP BY parm_cd
