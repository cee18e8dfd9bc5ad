-- order_rivers_by_area: reference statement of what the job returns (DuckDB, tables as views).
WITH gareas AS (
  SELECT usgs_gage AS gage_id, max(drain_area_sq_mi) AS area_sq_mi FROM sites WHERE usgs_gage IS NOT NULL GROUP BY 1)
SELECT 'Total' AS river, CAST(NULL AS DOUBLE) AS area_sq_mi, 1 AS position
UNION ALL
SELECT n.river, a.area_sq_mi, CAST(row_number() OVER (ORDER BY a.area_sq_mi DESC NULLS LAST, n.river) + 1 AS INTEGER)
FROM gage_network n LEFT JOIN gareas a USING (gage_id)
