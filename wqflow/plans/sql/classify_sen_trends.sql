-- classify_sen_trends: reference statement of what the job returns (DuckDB, tables as views).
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
lim_ranked AS (
  SELECT site_id, characteristic, fraction, unit, detection_limit,
         count(*) OVER (PARTITION BY site_id, characteristic, fraction, unit) AS n_limits,
         row_number() OVER (PARTITION BY site_id, characteristic, fraction, unit ORDER BY detection_limit) - 1 AS pos
  FROM obs WHERE detection_limit IS NOT NULL),
lim AS (
  SELECT site_id, characteristic, fraction, unit, detection_limit AS common_limit, n_limits
  FROM lim_ranked
  WHERE pos = floor(CAST(0.7 AS DOUBLE) * CAST(n_limits - 1 AS DOUBLE))),
culled AS (
  SELECT o.*, l.common_limit
  FROM obs o LEFT JOIN lim l
    ON o.site_id = l.site_id AND o.characteristic = l.characteristic AND o.fraction = l.fraction AND o.unit = l.unit
  WHERE NOT coalesce(o.detection_limit > l.common_limit, false)),
recensored AS (
  SELECT *,
         CASE WHEN result IS NULL THEN NULL WHEN common_limit IS NULL THEN result
              ELSE greatest(result, common_limit) END AS value,
         CASE WHEN result IS NULL OR common_limit IS NULL THEN false ELSE common_limit >= result END AS flag,
         CASE WHEN fraction IS NULL OR trim(fraction) = '' THEN characteristic
              ELSE fraction || ' ' || characteristic END AS analysis_name
  FROM culled),
vranked AS (
  SELECT site_id, sample_date, analysis_name, value, flag,
         row_number() OVER (PARTITION BY site_id, sample_date, analysis_name
                            ORDER BY retrieved_at, activity_identifier, sample_time, value, flag) AS rn
  FROM recensored WHERE value IS NOT NULL),
vals AS (SELECT site_id, sample_date, analysis_name, value, flag FROM vranked WHERE rn = 1),
periods(start_yr, end_yr) AS (VALUES (1978, 2017), (2008, 2017)),
pvals AS (
  SELECT v.*, p.start_yr, p.end_yr FROM vals v JOIN periods p
    ON v.sample_date BETWEEN make_date(p.start_yr - 1, 10, 1) AND make_date(p.end_yr, 9, 30)),
monthly AS (
  SELECT site_id, analysis_name, start_yr, end_yr, year(sample_date) AS year, month(sample_date) AS month,
         arg_min(value, sample_date) AS value
  FROM pvals GROUP BY ALL),
pairs AS (
  SELECT a.site_id, a.analysis_name, a.start_yr, a.end_yr, (b.value - a.value) / (b.year - a.year) AS slope,
         CAST(sign(b.value - a.value) AS INTEGER) AS sgn
  FROM monthly a JOIN monthly b
    ON a.site_id = b.site_id AND a.analysis_name = b.analysis_name AND a.start_yr = b.start_yr
   AND a.end_yr = b.end_yr AND a.month = b.month AND a.year < b.year),
sen AS (
  SELECT site_id, analysis_name, start_yr, end_yr, quantile_cont(slope, 0.5) AS sen_slope, count(*) AS n_pairs,
         CAST(sum(sgn) AS BIGINT) AS mk_s
  FROM pairs GROUP BY ALL),
ties AS (SELECT site_id, analysis_name, start_yr, end_yr, month, value, CAST(count(*) AS DOUBLE) AS t
         FROM monthly GROUP BY ALL),
permonth AS (
  SELECT site_id, analysis_name, start_yr, end_yr, month, sum(t) AS n, sum(t * (t - 1) * (2 * t + 5)) AS tie
  FROM ties GROUP BY ALL),
var AS (
  SELECT site_id, analysis_name, start_yr, end_yr, sum(n * (n - 1) * (2 * n + 5) - tie) / 18.0 AS mk_var
  FROM permonth GROUP BY ALL),
series AS (
  SELECT site_id, analysis_name, start_yr, end_yr, count(*) AS n_months, max(abs(value)) AS maxabs
  FROM monthly GROUP BY ALL),
stats AS (
  SELECT r.site_id, r.analysis_name, r.start_yr, r.end_yr, r.n_months, r.maxabs, s.sen_slope,
         coalesce(s.n_pairs, 0) AS n_pairs, coalesce(s.mk_s, 0) AS mk_s, v.mk_var,
         CASE WHEN v.mk_var > 0 THEN (coalesce(s.mk_s, 0) - sign(coalesce(s.mk_s, 0))) / sqrt(v.mk_var) END AS mk_z
  FROM series r
  LEFT JOIN sen s USING (site_id, analysis_name, start_yr, end_yr)
  LEFT JOIN var v USING (site_id, analysis_name, start_yr, end_yr)),
statsp AS (
  SELECT *, CASE WHEN mk_z IS NOT NULL THEN ((1.0 / (1.0 + 0.3275911 * (abs(mk_z) / sqrt(2.0)))) * (0.254829592 + (1.0 / (1.0 + 0.3275911 * (abs(mk_z) / sqrt(2.0)))) * (-0.284496736 + (1.0 / (1.0 + 0.3275911 * (abs(mk_z) / sqrt(2.0)))) * (1.421413741 + (1.0 / (1.0 + 0.3275911 * (abs(mk_z) / sqrt(2.0)))) * (-1.453152027 + (1.0 / (1.0 + 0.3275911 * (abs(mk_z) / sqrt(2.0)))) * 1.061405429))))) * exp(-((abs(mk_z) / sqrt(2.0)) * (abs(mk_z) / sqrt(2.0)))) END AS mk_p FROM stats),
trends AS (
  SELECT site_id AS site, analysis_name AS parameter, start_yr, end_yr,
         CASE WHEN maxabs <> 0 THEN sen_slope END AS sen_slope,
         CASE WHEN maxabs <> 0 THEN mk_s END AS mk_s,
         CASE WHEN maxabs <> 0 THEN mk_z END AS mk_z,
         CASE WHEN maxabs <> 0 THEN mk_p END AS mk_p, n_months
  FROM statsp)
SELECT site, parameter, start_yr, end_yr, tier,
       CASE WHEN tier > 0 THEN coalesce(CAST(sign(sen_slope) AS INTEGER), 0) ELSE 0 END AS direction
FROM (SELECT *, CASE WHEN n_months <= 50 THEN 0 WHEN mk_p <= 0.15 THEN 1
                     WHEN mk_p > 0.15 AND mk_p <= 0.3 THEN 2 ELSE 0 END AS tier FROM trends)
