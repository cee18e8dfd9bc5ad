-- legacy2_to_observations: reference statement of what the job returns (DuckDB, tables as views).
SELECT station_code AS site_id, monitoring_program AS org, startdate AS sample_date, starttime AS sample_time,
       medium AS media, analyte AS characteristic, fraction, units AS unit, result_value AS result,
       reporting_limit AS detection_limit
FROM legacy2_results
