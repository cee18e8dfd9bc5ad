-- select_network_members: reference statement of what the job returns (DuckDB, tables as views).
SELECT n.gage_id, n.river || ' ' || n.location AS label, a.year, a.p00665_kg AS tp_kg, a.p00630_kg AS no3_kg
FROM annual_loads a JOIN gage_network n ON a.site_no = n.gage_id
WHERE n.nested IS NULL OR n.nested = false
