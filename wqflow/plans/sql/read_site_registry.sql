-- read_site_registry: reference statement of what the job returns (DuckDB, tables as views).
SELECT station_code, 'ST_WQX-' || station_code AS station_id, usgs_code, usgs_gage, stream_name, lat_dd, long_dd,
       huc8, drain_area_sq_mi
FROM sites
