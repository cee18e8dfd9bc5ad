-- ingest_wqp_results: reference statement of what the job returns (DuckDB, tables as views).
SELECT monitoring_location_identifier AS site_id, organization_identifier AS org,
       activity_identifier AS activity_id, activity_start_date AS sample_date, activity_start_time AS sample_time,
       activity_start_time_zone AS tz, activity_media_name AS media, characteristic_name AS characteristic,
       result_sample_fraction_text AS fraction, result_measure_unit_code AS unit,
       CASE WHEN regexp_full_match(trim(result_measure_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(result_measure_value) AS DOUBLE) END AS result, detection_limit_value AS detection_limit, retrieved_at
FROM wqp_results
WHERE activity_media_name = 'Water' AND activity_type_code IS DISTINCT FROM 'Field Msr/Obs'
  AND trim(result_measure_value) IS DISTINCT FROM 'ND'
  AND (result_measure_value IS NULL OR trim(result_measure_value) = '' OR CASE WHEN regexp_full_match(trim(result_measure_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(result_measure_value) AS DOUBLE) END IS NOT NULL)
