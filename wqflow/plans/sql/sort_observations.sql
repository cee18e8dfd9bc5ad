-- sort_observations: reference statement of what the job returns (DuckDB, tables as views).
SELECT monitoring_location_identifier AS site_id,
       row_number() OVER (PARTITION BY monitoring_location_identifier
                          ORDER BY activity_start_date, activity_start_time, retrieved_at, activity_identifier,
                                   characteristic_name, result_measure_value) AS seq,
       activity_start_date AS sample_date, activity_start_time AS sample_time,
       characteristic_name AS characteristic, result_measure_value AS value_text
FROM wqp_results
