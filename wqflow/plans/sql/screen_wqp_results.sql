-- screen_wqp_results: reference statement of what the job returns (DuckDB, tables as views).
SELECT monitoring_location_identifier AS site_id, activity_identifier AS activity_id,
       activity_type_code AS activity_type, activity_media_name AS media, activity_start_date AS sample_date,
       characteristic_name AS characteristic, result_measure_value AS value_text
FROM wqp_results
WHERE activity_media_name = 'Water' AND activity_type_code IS DISTINCT FROM 'Field Msr/Obs'
  AND trim(result_measure_value) IS DISTINCT FROM 'ND'
