-- validate_temporal_columns: reference statement of what the job returns (DuckDB, tables as views).
SELECT site_no, sample_dt,
       CASE WHEN ok THEN lpad(split_part(t, ':', 1), 2, '0') || ':' || lpad(split_part(t, ':', 2), 2, '0') END
         AS sample_time,
       CASE WHEN sample_tm IS NULL THEN NULL ELSE coalesce(ok, false) END AS valid_time
FROM (SELECT *, regexp_full_match(t, '[0-9]{1,2}:[0-9]{1,2}')
                AND TRY_CAST(split_part(t, ':', 1) AS INTEGER) <= 23
                AND TRY_CAST(split_part(t, ':', 2) AS INTEGER) <= 59 AS ok
      FROM (SELECT *, trim(sample_tm) AS t FROM nwis_samples))
