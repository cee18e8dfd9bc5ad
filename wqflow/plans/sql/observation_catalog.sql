-- observation_catalog: reference statement of what the job returns (DuckDB, tables as views).
SELECT characteristic_name AS characteristic, result_sample_fraction_text AS fraction,
       result_measure_unit_code AS unit, count(*) AS n_rows, count(DISTINCT monitoring_location_identifier) AS n_sites
FROM wqp_results GROUP BY ALL
