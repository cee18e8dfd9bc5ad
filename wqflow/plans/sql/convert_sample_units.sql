-- convert_sample_units: reference statement of what the job returns (DuckDB, tables as views).
SELECT n.site_no, n.sample_dt, coalesce(u.parm_cd_storet, n.parm_cd) AS parm_cd, n.remark_cd,
       CASE WHEN u.conversion IS NOT NULL THEN n.result_va * u.conversion ELSE n.result_va END AS result_va
FROM nwis_samples n LEFT JOIN unit_conversions u ON n.parm_cd = u.parm_cd_nwis
