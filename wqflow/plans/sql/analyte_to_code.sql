-- analyte_to_code: reference statement of what the job returns (DuckDB, tables as views).
SELECT w.monitoring_location_identifier AS site_id, w.activity_start_date AS sample_date,
       w.characteristic_name AS characteristic, coalesce(w.result_sample_fraction_text, '') AS fraction,
       coalesce(w.result_measure_unit_code, '') AS unit,
       CASE WHEN x.parm_cd IS NOT NULL THEN printf('%05d', x.parm_cd) END AS parm_cd
FROM wqp_results w LEFT JOIN crosswalk x
  ON w.characteristic_name = x.characteristic_name
 AND coalesce(w.result_sample_fraction_text, '') = coalesce(x.sample_fraction, '')
 AND coalesce(w.result_measure_unit_code, '') = x.measure_unit
