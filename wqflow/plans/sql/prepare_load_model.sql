-- prepare_load_model: reference statement of what the job returns (DuckDB, tables as views).
WITH encoded AS (
  SELECT *, greatest(result, detection_limit) AS value,
         CASE WHEN detection_limit IS NOT NULL AND (result IS NULL OR result <= detection_limit) THEN '<' ELSE '' END AS remark
  FROM {harmonise_observations}),
coded AS (
  SELECT s.usgs_gage AS gage, e.sample_date, printf('%05d', x.parm_cd) AS parm_cd, e.value, e.remark, e.source_rank, e.sample_time
  FROM encoded e JOIN sites s ON e.site_id = 'ST_WQX-' || s.station_code
  JOIN crosswalk x ON e.characteristic = x.characteristic_name AND coalesce(e.fraction, '') = coalesce(x.sample_fraction, '')
                  AND coalesce(e.unit, '') = coalesce(x.measure_unit, '')
  WHERE s.usgs_gage IS NOT NULL AND x.parm_cd IS NOT NULL AND e.sample_date IS NOT NULL AND e.value IS NOT NULL),
samples AS (
  SELECT * FROM coded
  QUALIFY row_number() OVER (PARTITION BY gage, sample_date, parm_cd
                             ORDER BY source_rank, sample_time NULLS LAST, value, remark) = 1)
SELECT gage, sample_date, parm_cd, value, remark, source_rank,
       (SELECT max(flow_cfs) FROM daily_flow f WHERE f.site_no = gage AND f.obs_date = sample_date AND f.flow_cfs >= 0) AS flow_cfs
FROM samples
