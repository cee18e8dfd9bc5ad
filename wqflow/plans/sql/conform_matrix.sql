-- conform_matrix: what became of each column of the archive matrix and of the stored one.
WITH archive AS (
  SELECT 'p' || parm_cd AS column_name, count(value) AS n FROM {pivot_legacy} GROUP BY ALL
  UNION ALL
  SELECT unnest(['gage', 'sample_date']), unnest([count(gage_id), count(start_date)])
  FROM (SELECT DISTINCT gage_id, start_date FROM {pivot_legacy}))
SELECT column_name, CASE WHEN s.position IS NULL THEN 'dropped' WHEN a.n IS NULL THEN 'filled' ELSE 'kept' END AS action,
       s.column_type, s.position, coalesce(a.n, 0) AS n_values
FROM {align_wide_schema} s FULL JOIN archive a USING (column_name)
