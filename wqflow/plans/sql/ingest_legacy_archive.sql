-- ingest_legacy_archive: reference statement of what the job returns (DuckDB, tables as views).
SELECT agency, trim(station) AS station, printf('%05d', param) AS parm_cd, start_date,
       CASE WHEN trim(start_time) <> '' THEN trim(start_time) END AS start_time, end_date,
       CASE WHEN regexp_full_match(trim(result_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(result_value) AS DOUBLE) END AS result, remark
FROM legacy_results WHERE CASE WHEN regexp_full_match(trim(result_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(result_value) AS DOUBLE) END IS NOT NULL AND start_date IS NOT NULL
