-- align_wide_schema: reference statement of what the job returns (DuckDB, tables as views).
WITH clean0 AS (
  SELECT * REPLACE (coalesce(result_sample_fraction_text, '') AS result_sample_fraction_text,
                    coalesce(result_measure_unit_code, '') AS result_measure_unit_code)
  FROM wqp_results
  WHERE activity_media_name IS DISTINCT FROM 'Sediment'),
clean1 AS (
  SELECT * REPLACE (
    CASE WHEN characteristic_name = 'Nitrate + Nitrite'
           OR starts_with(characteristic_name, 'Inorganic nitrogen (nitrate and nitrite) ***retired***')
         THEN 'Inorganic nitrogen (nitrate and nitrite)' ELSE characteristic_name END AS characteristic_name)
  FROM clean0),
clean2 AS (
  SELECT * REPLACE (
    CASE WHEN characteristic_name = 'Total dissolved solids' THEN 'Dissolved'
         WHEN characteristic_name = 'Alkalinity, total' AND result_sample_fraction_text = '' THEN 'Total'
         WHEN characteristic_name = 'Hardness, Ca, Mg' THEN ''
         WHEN characteristic_name = 'Turbidity' AND result_sample_fraction_text = '' THEN 'Total'
         WHEN characteristic_name IN ('Volatile suspended solids', 'Total suspended solids')
              AND result_sample_fraction_text = '' THEN 'Non-filterable'
         WHEN characteristic_name = 'pH' THEN 'Total'
         WHEN characteristic_name = 'Dissolved oxygen (DO)' THEN 'Dissolved'
         ELSE result_sample_fraction_text END AS result_sample_fraction_text,
    CASE WHEN characteristic_name = 'Dissolved oxygen (DO)' THEN 'Oxygen' ELSE characteristic_name END
      AS characteristic_name,
    CASE WHEN lower(result_measure_unit_code) IN ('mg/l', 'ug/l') THEN lower(result_measure_unit_code)
         ELSE result_measure_unit_code END AS result_measure_unit_code)
  FROM clean1),
clean AS (
  SELECT * REPLACE (
    CASE WHEN characteristic_name IN ('Kjeldahl nitrogen', 'Nitrate', 'Nitrite', 'Ammonia',
                                      'Inorganic nitrogen (nitrate and nitrite)') THEN 'mg/l as N'
         WHEN characteristic_name IN ('Phosphorus', 'Hydrolyzable phosphorus', 'Organic Phosphorus') THEN 'mg/l as P'
         WHEN characteristic_name = 'pH' THEN 'std units'
         WHEN characteristic_name = 'Hardness, Ca, Mg' THEN 'mg/l CaCO3'
         WHEN characteristic_name = 'Specific conductance' THEN 'uS/cm @25C'
         WHEN characteristic_name = 'Ammonia-nitrogen' THEN 'mg/l as N'
         ELSE result_measure_unit_code END AS result_measure_unit_code,
    CASE WHEN characteristic_name = 'Specific conductance' THEN 'Total' ELSE result_sample_fraction_text END
      AS result_sample_fraction_text,
    CASE WHEN characteristic_name = 'Ammonia-nitrogen' THEN 'Ammonia and ammonium' ELSE characteristic_name END
      AS characteristic_name)
  FROM clean2),
xw AS (
  SELECT parm_cd, printf('%05d', parm_cd) AS code5, characteristic_name AS xc,
         coalesce(sample_fraction, '') AS xf, measure_unit AS xu
  FROM crosswalk),
enc AS (
  SELECT c.*, greatest(r, detection_limit_value) AS value,
         CASE WHEN detection_limit_value IS NOT NULL AND (r IS NULL OR r <= detection_limit_value) THEN '<' ELSE '' END
           AS remark
  FROM (SELECT *, CASE WHEN regexp_full_match(trim(result_measure_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(result_measure_value) AS DOUBLE) END AS r FROM clean) c),
coded AS (
  SELECT e.*, x.code5 AS parm_cd, s.usgs_gage AS gage
  FROM enc e
  JOIN xw x ON e.characteristic_name = x.xc AND e.result_sample_fraction_text = x.xf
           AND e.result_measure_unit_code = x.xu
  JOIN sites s ON e.monitoring_location_identifier = 'ST_WQX-' || s.station_code AND s.usgs_gage IS NOT NULL
  WHERE e.value IS NOT NULL),
mranked AS (
  SELECT gage, activity_start_date AS sample_date, parm_cd, value, remark,
         row_number() OVER (PARTITION BY gage, activity_start_date, parm_cd
                            ORDER BY retrieved_at, activity_identifier, activity_start_time, value) AS rn
  FROM coded),
model AS (SELECT gage, sample_date, parm_cd, value, remark FROM mranked WHERE rn = 1)
SELECT * FROM (VALUES ('gage', 'string', 1), ('sample_date', 'date', 2)) t(column_name, column_type, position)
UNION ALL
SELECT 'p' || parm_cd, 'double', CAST(2 * i + 1 AS INTEGER) FROM (SELECT parm_cd, dense_rank() OVER (ORDER BY parm_cd) AS i FROM (SELECT DISTINCT parm_cd FROM model))
UNION ALL
SELECT 'r' || parm_cd, 'string', CAST(2 * i + 2 AS INTEGER) FROM (SELECT parm_cd, dense_rank() OVER (ORDER BY parm_cd) AS i FROM (SELECT DISTINCT parm_cd FROM model))
