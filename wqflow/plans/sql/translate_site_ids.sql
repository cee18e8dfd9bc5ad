-- translate_site_ids: reference statement of what the job returns (DuckDB, tables as views).
SELECT w.monitoring_location_identifier AS site_id, w.activity_start_date AS sample_date,
       w.characteristic_name AS characteristic, s.usgs_code AS usgs_id
FROM wqp_results w LEFT JOIN sites s ON w.monitoring_location_identifier = 'ST_WQX-' || s.station_code
