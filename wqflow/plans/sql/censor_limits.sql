-- censor_limits: reference statement of what the job returns (DuckDB, tables as views).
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
obs AS (
  SELECT monitoring_location_identifier AS site_id, characteristic_name AS characteristic,
         result_sample_fraction_text AS fraction, result_measure_unit_code AS unit,
         activity_start_date AS sample_date, activity_start_time AS sample_time,
         activity_media_name AS media, CASE WHEN regexp_full_match(trim(result_measure_value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(result_measure_value) AS DOUBLE) END AS result,
         detection_limit_value AS detection_limit, retrieved_at, activity_identifier, result_measure_value
  FROM clean),
lim AS (
  SELECT site_id, characteristic, fraction, unit, max(detection_limit) AS common_limit,
         count(detection_limit) AS n_limits
  FROM obs WHERE detection_limit IS NOT NULL
  GROUP BY site_id, characteristic, fraction, unit)
SELECT * FROM lim
