-- compare_trend_methods: directions of the seasonal test and of the load model for the same station, analysis and period.
WITH codes AS (SELECT DISTINCT analysis_name, printf('%05d', parm_cd) AS parameter_cd FROM {name_analyses}),
pairs AS (
  SELECT s.site, s.parameter, m.parameter_cd, s.start_yr, s.end_yr,
         CASE WHEN s.tier = 1 THEN s.direction ELSE 0 END AS seasonal,
         CAST(coalesce(m.likecup > 0.85, false) AS INTEGER) - CAST(coalesce(m.likecdown > 0.85, false) AS INTEGER) AS model
  FROM {classify_sen_trends} s
  JOIN sites r ON s.site = 'ST_WQX-' || r.station_code
  JOIN codes c ON s.parameter = c.analysis_name
  JOIN model_estimates m ON m.site_no = r.usgs_gage AND m.parameter_cd = c.parameter_cd
                        AND m.yr_start = s.start_yr AND m.yr_end = s.end_yr)
SELECT *, CASE WHEN seasonal = 0 AND model = 0 THEN 'none' WHEN model = 0 THEN 'seasonal only'
               WHEN seasonal = 0 THEN 'model only' WHEN seasonal = model THEN 'agree' ELSE 'oppose' END AS verdict
FROM pairs
