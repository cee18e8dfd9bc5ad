-- drop_sparse_analytes: reference statement of what the job returns (DuckDB, tables as views).
SELECT site_id, characteristic, fraction, n, censored_share
FROM (SELECT site_id, characteristic, fraction, count(value) AS n,
             avg(CASE WHEN value IS NOT NULL THEN CAST(remark = '<' AS DOUBLE) END) AS censored_share
      FROM (SELECT monitoring_location_identifier AS site_id, characteristic_name AS characteristic,
                   result_sample_fraction_text AS fraction, greatest(r, l) AS value,
                   CASE WHEN l IS NOT NULL AND (r IS NULL OR r <= l) THEN '<' ELSE '' END AS remark
            FROM (SELECT *, CASE WHEN regexp_full_match(trim(result_measure_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(result_measure_value) AS DOUBLE) END AS r, detection_limit_value AS l FROM wqp_results))
      GROUP BY ALL)
WHERE n > 50 AND censored_share < 0.5
