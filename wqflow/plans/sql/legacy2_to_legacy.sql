-- legacy2_to_legacy: reference statement of what the job returns (DuckDB, tables as views).
SELECT r.station_code AS station, x.parm_cd, r.startdate AS start_date,
       CASE WHEN regexp_full_match(r.starttime, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN CASE WHEN left(r.starttime, 2) = '00' THEN '' ELSE ltrim(left(r.starttime, 2), '0') END
                 || substr(r.starttime, 4, 2) END AS start_time,
       r.censored_result AS result, r.remark
FROM legacy2_results r
LEFT JOIN crosswalk x ON coalesce(r.analyte, '') = coalesce(x.characteristic_name, '')
  AND coalesce(r.fraction, '') = coalesce(x.sample_fraction, '') AND coalesce(r.units, '') = coalesce(x.measure_unit, '')
