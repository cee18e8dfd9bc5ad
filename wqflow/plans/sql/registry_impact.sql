-- registry_impact: reference statement of what the job returns (DuckDB, tables as views).
WITH archive AS (
  SELECT row_number() OVER () AS id, trim(station) AS station, param AS parm_cd
  FROM legacy_results WHERE agency = '21STAMB' AND start_date IS NOT NULL),
before AS (
  SELECT DISTINCT a.id, a.parm_cd, s.usgs_gage AS gage_id
  FROM archive a JOIN sites s ON a.station = s.usgs_gage OR (a.station = s.usgs_code AND s.usgs_gage IS NOT NULL)),
later AS (
  SELECT DISTINCT a.id, a.parm_cd, s.usgs_gage AS gage_id
  FROM archive a JOIN sites_revised s ON a.station = s.usgs_gage OR (a.station = s.usgs_code AND s.usgs_gage IS NOT NULL))
SELECT coalesce(b.gage_id, l.gage_id) AS gage_id, coalesce(b.parm_cd, l.parm_cd) AS parm_cd,
       count(b.id) AS n_before, count(l.id) AS n_after,
       count(*) FILTER (b.id IS NULL) AS n_gained, count(*) FILTER (l.id IS NULL) AS n_lost
FROM before b FULL JOIN later l ON b.id = l.id AND b.gage_id = l.gage_id
GROUP BY 1, 2
