-- remap_stations: reference statement of what the job returns (DuckDB, tables as views).
SELECT l.agency, coalesce(a.to_id, trim(l.station)) AS station_id, l.param, l.start_date, l.result_value
FROM legacy_results l LEFT JOIN station_aliases a ON a.from_id = trim(l.station)
