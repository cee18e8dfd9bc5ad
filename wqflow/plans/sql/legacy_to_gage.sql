-- legacy_to_gage: reference statement of what the job returns (DuckDB, tables as views).
WITH legrows AS (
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
  JOIN sites s ON r.code2 = s.station_code AND s.usgs_gage IS NOT NULL)
SELECT * FROM togage
