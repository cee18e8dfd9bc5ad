-- clip_period: reference statement of what the job returns (DuckDB, tables as views).
SELECT site_no, sample_dt, parm_cd, remark_cd, result_va FROM nwis_samples
WHERE sample_dt BETWEEN DATE '2007-10-01' AND DATE '2017-09-30'
