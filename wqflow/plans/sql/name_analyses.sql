-- name_analyses: reference statement of what the job returns (DuckDB, tables as views).
SELECT parm_cd, characteristic_name, sample_fraction, CASE WHEN sample_fraction IS NULL OR trim(sample_fraction) = '' THEN characteristic_name ELSE sample_fraction || ' ' || characteristic_name END AS analysis_name,
       translate(CASE WHEN sample_fraction IS NULL OR trim(sample_fraction) = '' THEN characteristic_name ELSE sample_fraction || ' ' || characteristic_name END, '()', '<>') AS column_name
FROM crosswalk
