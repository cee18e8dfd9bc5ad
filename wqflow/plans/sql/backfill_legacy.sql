-- backfill_legacy: reference statement of what the job returns (DuckDB, tables as views).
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
model AS (SELECT gage, sample_date, parm_cd, value, remark FROM mranked WHERE rn = 1),
legrows AS (
  SELECT trim(station) AS station, param, start_date, CASE WHEN regexp_full_match(trim(result_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(result_value) AS DOUBLE) END AS result, remark
  FROM legacy_results WHERE agency = '21STAMB' AND start_date IS NOT NULL),
togage AS (
  SELECT station AS gage_id, station, param AS parm_cd, start_date, result, remark
  FROM legrows WHERE station IN (SELECT usgs_gage FROM sites WHERE usgs_gage IS NOT NULL)
  UNION ALL
  SELECT s.usgs_gage AS gage_id, l.station, l.param AS parm_cd, l.start_date, l.result, l.remark
  FROM legrows l JOIN sites s ON l.station = s.usgs_code
  WHERE s.usgs_gage IS NOT NULL AND s.usgs_gage <> s.usgs_code),
recovered AS (
  SELECT s.usgs_gage AS gage_id, r.station, r.param AS parm_cd, r.start_date, r.result
  FROM (SELECT l.*, coalesce(a.to_id, l.code) AS code2
        FROM (SELECT *, regexp_replace(station, ' +', '-', 'g') AS code FROM legrows) l
        LEFT JOIN station_aliases a ON a.id_kind = 'state' AND a.from_id = l.code) r
  JOIN sites s ON r.code2 = s.station_code AND s.usgs_gage IS NOT NULL),
rekeyed AS (
  SELECT gage_id, start_date, printf('%05d', CASE WHEN parm_cd = 940 THEN 99220 ELSE parm_cd END) AS parm_cd, result
  FROM (SELECT gage_id, start_date, parm_cd, result FROM togage
        UNION ALL SELECT gage_id, start_date, parm_cd, result FROM recovered)),
gaps AS (
  SELECT * FROM rekeyed r
  WHERE parm_cd IN ('00530', '00535', '00600', '00610', '00625', '00630', '00665', '00666', '00667', '00946',
                    '80154', '99220', '01045', '01046')
    AND NOT EXISTS (SELECT 1 FROM model m
                    WHERE m.gage = r.gage_id AND m.sample_date = r.start_date AND m.parm_cd = r.parm_cd)),
pleg AS (
  SELECT gage_id, start_date, parm_cd, min(result) AS value FROM gaps WHERE result IS NOT NULL
  GROUP BY gage_id, start_date, parm_cd),
legday AS (
  SELECT gage_id, start_date,
         max(CASE WHEN parm_cd = '00600' THEN value END) AS tn, max(CASE WHEN parm_cd = '00625' THEN value END) AS tkn,
         max(CASE WHEN parm_cd = '00630' THEN value END) AS no23, max(CASE WHEN parm_cd = '00665' THEN value END) AS tp,
         max(CASE WHEN parm_cd = '00666' THEN value END) AS dp
  FROM pleg GROUP BY gage_id, start_date),
filled AS (
  SELECT gage_id, start_date, parm_cd, value FROM pleg WHERE parm_cd <> '00667'
  UNION ALL
  SELECT gage_id, start_date, '00600', tkn + no23 FROM legday WHERE tn IS NULL AND tkn IS NOT NULL AND no23 IS NOT NULL
  UNION ALL
  SELECT gage_id, start_date, '00667', greatest(tp - dp, 0.0) FROM legday WHERE tp IS NOT NULL AND dp IS NOT NULL),
merged AS (
  SELECT gage, sample_date, parm_cd, value, remark, 'modern' AS source FROM model m
  WHERE NOT EXISTS (SELECT 1 FROM filled f WHERE f.gage_id = m.gage AND f.start_date = m.sample_date)
  UNION ALL
  SELECT gage_id, start_date, parm_cd, value, CAST(NULL AS VARCHAR), 'legacy' FROM filled)
SELECT * FROM merged
