-- prune_observations: reference statement of what the job returns (DuckDB, tables as views).
SELECT monitoring_location_identifier AS site_id, activity_start_date AS sample_date,
       characteristic_name AS characteristic, result_sample_fraction_text AS fraction,
       result_measure_unit_code AS unit, result_measure_value AS value_text
FROM wqp_results w
WHERE characteristic_name IS NOT NULL AND characteristic_name <> 'Suspended Sediment Concentration (SSC)'
  AND EXISTS (SELECT 1 FROM crosswalk x
              WHERE x.characteristic_name = w.characteristic_name
                AND (x.sample_fraction = w.result_sample_fraction_text OR x.sample_fraction IS NULL
                     OR w.result_sample_fraction_text IS NULL))
