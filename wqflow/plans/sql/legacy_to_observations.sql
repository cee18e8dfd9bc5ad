-- legacy_to_observations: reference statement of what the job returns (DuckDB, tables as views).
SELECT 'ST_WQX-' || s.station_code AS site_id, l.agency AS org, l.start_date AS sample_date,
       CASE WHEN regexp_full_match(trim(l.start_time), '[0-9]{1,4}') AND TRY_CAST(substr(lpad(trim(l.start_time), 4, '0'), 1, 2) AS INTEGER) <= 23 AND TRY_CAST(substr(lpad(trim(l.start_time), 4, '0'), 3, 2) AS INTEGER) <= 59
            THEN substr(lpad(trim(l.start_time), 4, '0'), 1, 2) || ':' || substr(lpad(trim(l.start_time), 4, '0'), 3, 2) || ':00' END
         AS sample_time,
       x.characteristic_name AS characteristic,
       CASE WHEN x.parm_cd IS NOT NULL THEN coalesce(x.sample_fraction, '') END AS fraction, x.measure_unit AS unit,
       CASE WHEN l.remark IN ('K', 'U', 'M') THEN NULL ELSE CASE WHEN regexp_full_match(trim(l.result_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(l.result_value) AS DOUBLE) END END AS result,
       CASE WHEN l.remark IN ('K', 'U', 'M') THEN CASE WHEN regexp_full_match(trim(l.result_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(l.result_value) AS DOUBLE) END END AS detection_limit, 2 AS source_rank
FROM legacy_results l JOIN sites s ON trim(l.station) = s.usgs_code
LEFT JOIN crosswalk x ON l.param = x.parm_cd
