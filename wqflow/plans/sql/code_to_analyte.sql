-- code_to_analyte: reference statement of what the job returns (DuckDB, tables as views).
SELECT n.site_no, n.sample_dt, n.parm_cd, n.result_va, x.characteristic_name AS characteristic,
       CASE WHEN x.parm_cd IS NOT NULL THEN coalesce(x.sample_fraction, '') END AS fraction, x.measure_unit AS unit
FROM nwis_samples n LEFT JOIN crosswalk x ON n.parm_cd = x.parm_cd
