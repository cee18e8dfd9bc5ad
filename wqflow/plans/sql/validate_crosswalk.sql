-- validate_crosswalk: reference statement of what the job returns (DuckDB, tables as views).
SELECT 'triple' AS kind, characteristic_name || '|' || coalesce(sample_fraction, '') || '|' || measure_unit AS key_text,
       count(*) AS n
FROM crosswalk GROUP BY characteristic_name, coalesce(sample_fraction, ''), measure_unit HAVING count(*) > 1
UNION ALL
SELECT 'code', CAST(parm_cd AS VARCHAR), count(*) FROM crosswalk GROUP BY parm_cd HAVING count(*) > 1
