-- name_release_columns: reference statement of what the job returns (DuckDB, tables as views).
WITH cols AS (SELECT column_name AS raw_name FROM (DESCRIBE annual_loads))
SELECT raw_name,
       CASE WHEN raw_name = 'site_no' THEN 'site' WHEN raw_name = 'year' THEN 'year'
            WHEN raw_name = 'mean_flow_cms' THEN 'flow [cms]'
            ELSE CASE substr(raw_name, 2, 5) WHEN '00530' THEN 'total suspended solids' WHEN '00535' THEN 'volatile suspended solids' WHEN '00600' THEN 'total nitrogen' WHEN '00610' THEN 'ammonia nitrogen' WHEN '00625' THEN 'organic nitrogen' WHEN '00630' THEN 'nitrate nitrogen' WHEN '00665' THEN 'total phosphorus' WHEN '00666' THEN 'dissolved phosphorus' WHEN '00667' THEN 'particulate phosphorus' WHEN '00946' THEN 'sulfate' WHEN '80154' THEN 'suspended sediment' WHEN '99220' THEN 'chloride' WHEN '01045' THEN 'iron' END || ' [' || CASE split_part(raw_name, '_', 2) WHEN 'n' THEN 'count'
                                          ELSE split_part(raw_name, '_', 2) END || ']' END AS release_name
FROM cols
WHERE raw_name IN ('site_no', 'year', 'mean_flow_cms')
   OR regexp_full_match(raw_name, 'p(00530|00535|00600|00610|00625|00630|00665|00666|00667|00946|80154|99220|01045)_(kg|gse|n)')
