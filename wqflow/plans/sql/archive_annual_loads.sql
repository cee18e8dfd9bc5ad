-- archive_annual_loads: reference statement of what the job returns (DuckDB, tables as views).
WITH longloads AS (
  SELECT a.site_no, a.year, u.parameter_cd, u.measure, u.value
  FROM annual_loads a CROSS JOIN LATERAL (VALUES
      ('00530', 'kg', CAST(p00530_kg AS DOUBLE)),
      ('00530', 'gse', CAST(p00530_gse AS DOUBLE)),
      ('00530', 'n', CAST(p00530_n AS DOUBLE)),
      ('00535', 'kg', CAST(p00535_kg AS DOUBLE)),
      ('00535', 'gse', CAST(p00535_gse AS DOUBLE)),
      ('00535', 'n', CAST(p00535_n AS DOUBLE)),
      ('00600', 'kg', CAST(p00600_kg AS DOUBLE)),
      ('00600', 'gse', CAST(p00600_gse AS DOUBLE)),
      ('00600', 'n', CAST(p00600_n AS DOUBLE)),
      ('00610', 'kg', CAST(p00610_kg AS DOUBLE)),
      ('00610', 'gse', CAST(p00610_gse AS DOUBLE)),
      ('00610', 'n', CAST(p00610_n AS DOUBLE)),
      ('00625', 'kg', CAST(p00625_kg AS DOUBLE)),
      ('00625', 'gse', CAST(p00625_gse AS DOUBLE)),
      ('00625', 'n', CAST(p00625_n AS DOUBLE)),
      ('00630', 'kg', CAST(p00630_kg AS DOUBLE)),
      ('00630', 'gse', CAST(p00630_gse AS DOUBLE)),
      ('00630', 'n', CAST(p00630_n AS DOUBLE)),
      ('00665', 'kg', CAST(p00665_kg AS DOUBLE)),
      ('00665', 'gse', CAST(p00665_gse AS DOUBLE)),
      ('00665', 'n', CAST(p00665_n AS DOUBLE)),
      ('00666', 'kg', CAST(p00666_kg AS DOUBLE)),
      ('00666', 'gse', CAST(p00666_gse AS DOUBLE)),
      ('00666', 'n', CAST(p00666_n AS DOUBLE)),
      ('00667', 'kg', CAST(p00667_kg AS DOUBLE)),
      ('00667', 'gse', CAST(p00667_gse AS DOUBLE)),
      ('00667', 'n', CAST(p00667_n AS DOUBLE)),
      ('00946', 'kg', CAST(p00946_kg AS DOUBLE)),
      ('00946', 'gse', CAST(p00946_gse AS DOUBLE)),
      ('00946', 'n', CAST(p00946_n AS DOUBLE)),
      ('80154', 'kg', CAST(p80154_kg AS DOUBLE)),
      ('80154', 'gse', CAST(p80154_gse AS DOUBLE)),
      ('80154', 'n', CAST(p80154_n AS DOUBLE)),
      ('99220', 'kg', CAST(p99220_kg AS DOUBLE)),
      ('99220', 'gse', CAST(p99220_gse AS DOUBLE)),
      ('99220', 'n', CAST(p99220_n AS DOUBLE)),
      ('01045', 'kg', CAST(p01045_kg AS DOUBLE)),
      ('01045', 'gse', CAST(p01045_gse AS DOUBLE)),
      ('01045', 'n', CAST(p01045_n AS DOUBLE))) u(parameter_cd, measure, value))
SELECT site_no, year, parameter_cd, value, 'kg' AS unit FROM longloads WHERE measure = 'kg'
