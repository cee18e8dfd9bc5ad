-- attach_site_info: reference statement of what the job returns (DuckDB, tables as views).
SELECT s.station_code, w.monitoring_location_identifier AS site_id, w.activity_start_date AS sample_date,
       w.characteristic_name AS characteristic, w.result_measure_value AS value_text,
       s.lat_dd, s.long_dd, s.huc8, s.stream_name, s.location
FROM wqp_results w RIGHT JOIN sites s ON w.monitoring_location_identifier = 'ST_WQX-' || s.station_code
