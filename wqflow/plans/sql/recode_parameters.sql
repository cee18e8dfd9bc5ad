-- recode_parameters: reference statement of what the job returns (DuckDB, tables as views).
SELECT site_no, sample_dt, printf('%05d', CASE parm_cd WHEN 631 THEN 630 WHEN 70301 THEN 70302 WHEN 902 THEN 903 WHEN 403 THEN 400 WHEN 90410 THEN 410 WHEN 940 THEN 99220 WHEN 945 THEN 946 ELSE parm_cd END) AS parm_cd, remark_cd, result_va
FROM nwis_samples
WHERE parm_cd IS NULL OR parm_cd NOT IN (94, 435, 90095, 31625, 39370, 39365, 39360, 560, 939)
