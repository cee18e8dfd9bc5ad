-- encode_censored: reference statement of what the job returns (DuckDB, tables as views).
SELECT site_id, sample_date, characteristic, greatest(r, l) AS value,
       CASE WHEN l IS NOT NULL AND (r IS NULL OR r <= l) THEN '<' ELSE '' END AS remark
FROM (SELECT monitoring_location_identifier AS site_id, activity_start_date AS sample_date,
             characteristic_name AS characteristic, CASE WHEN regexp_full_match(trim(result_measure_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(result_measure_value) AS DOUBLE) END AS r, detection_limit_value AS l
      FROM wqp_results)
