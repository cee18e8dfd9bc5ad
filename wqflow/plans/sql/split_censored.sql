-- split_censored: reference statement of what the job returns (DuckDB, tables as views).
SELECT site_no, sample_dt, parm_cd, remark_cd,
       CASE WHEN remark_cd = '<' THEN NULL ELSE result_va END AS result,
       CASE WHEN remark_cd = '<' THEN result_va END AS detection_limit
FROM nwis_samples
