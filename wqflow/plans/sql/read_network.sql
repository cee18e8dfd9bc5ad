-- read_network: reference statement of what the job returns (DuckDB, tables as views).
SELECT gage_id, river, location, river || ' ' || location AS label, scale_factor, upstream_gage, nested
FROM gage_network
