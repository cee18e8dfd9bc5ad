-- nwis_to_observations: reference statement of what the job returns (DuckDB, tables as views).
SELECT 'ST_WQX-' || s.station_code AS site_id, n.agency_cd AS org, n.sample_dt AS sample_date,
       n.sample_tm AS sample_time, n.sample_start_time_datum_cd AS tz, CAST(NULL AS VARCHAR) AS media,
       x.characteristic_name AS characteristic,
       CASE WHEN x.parm_cd IS NOT NULL THEN coalesce(x.sample_fraction, '') END AS fraction, x.measure_unit AS unit,
       CASE WHEN n.remark_cd = '<' THEN NULL ELSE n.result_va END AS result,
       CASE WHEN n.remark_cd = '<' THEN n.result_va END AS detection_limit, 1 AS source_rank
FROM nwis_samples n JOIN sites s ON n.site_no = s.usgs_code
LEFT JOIN crosswalk x ON n.parm_cd = x.parm_cd
WHERE n.sample_tm IS DISTINCT FROM 'NaT'
