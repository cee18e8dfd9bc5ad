-- joint_trend_scale: model and seasonal changes over the largest significant change of their parameter.
WITH codes AS (SELECT DISTINCT analysis_name, printf('%05d', parm_cd) AS parameter_cd FROM {name_analyses}),
changes AS (
  SELECT 'model' AS source, site_no AS site, '' AS parameter, parameter_cd, yr_start AS start_yr, yr_end AS end_yr,
         estc AS change, coalesce(likecup > 0.85, false) OR coalesce(likecdown > 0.85, false) AS significant
  FROM model_estimates
  UNION ALL
  SELECT 'seasonal', d.site, d.parameter, c.parameter_cd, d.start_yr, d.end_yr, d.change, coalesce(t.mk_p <= 0.15, false)
  FROM {concentration_change} d
  JOIN {trend_analysis} t USING (site, parameter, start_yr, end_yr)
  JOIN codes c ON d.parameter = c.analysis_name),
largest AS (SELECT parameter_cd, max(abs(change)) AS m FROM changes WHERE significant GROUP BY parameter_cd)
SELECT c.*, CASE WHEN change IS NULL THEN NULL WHEN m IS NULL OR m = 0 THEN 0 ELSE change / m END AS scaled
FROM changes c LEFT JOIN largest USING (parameter_cd)
