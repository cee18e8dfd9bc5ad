-- normalise_sample_times: reference statement of what the job returns (DuckDB, tables as views).
SELECT station, start_date, start_time,
       CASE WHEN ok THEN substr(lpad(trim(start_time), 4, '0'), 1, 2) || ':' || substr(lpad(trim(start_time), 4, '0'), 3, 2) END AS sample_time,
       CASE WHEN ok AND start_date IS NOT NULL
            THEN make_timestamp(year(start_date), month(start_date), day(start_date),
                                CAST(substr(lpad(trim(start_time), 4, '0'), 1, 2) AS BIGINT), CAST(substr(lpad(trim(start_time), 4, '0'), 3, 2) AS BIGINT), 0.0) END AS sample_ts
FROM (SELECT *, regexp_full_match(trim(start_time), '[0-9]{1,4}') AND TRY_CAST(substr(lpad(trim(start_time), 4, '0'), 1, 2) AS INTEGER) <= 23 AND TRY_CAST(substr(lpad(trim(start_time), 4, '0'), 3, 2) AS INTEGER) <= 59 AS ok FROM legacy_results)
