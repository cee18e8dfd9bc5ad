-- ingest_nwis_samples: reference statement of what the job returns (DuckDB, tables as views).
SELECT site_no, sample_dt, sample_tm, sample_start_time_datum_cd AS tz, printf('%05d', parm_cd) AS parm_cd,
       remark_cd, result_va, retrieved_at
FROM nwis_samples WHERE medium_cd = 'WS' AND sample_dt IS NOT NULL AND parm_cd IN (665, 666, 667, 530, 535, 625, 610, 600, 630, 631, 400, 915, 99220, 91051, 91052, 945, 946, 80154, 1045, 1046)
