-- profile_table: reference statement of what the job returns (DuckDB, tables as views).
SELECT col AS "column", count(*) AS n_rows, count(value) AS n_values, max(value) AS max,
       CAST(NULL AS INTEGER[]) AS years
FROM annual_loads a CROSS JOIN LATERAL (VALUES
        ('year', CAST(year AS DOUBLE)),
        ('flow_days', CAST(flow_days AS DOUBLE)),
        ('p00530_kg', CAST(p00530_kg AS DOUBLE)),
        ('p00530_gse', CAST(p00530_gse AS DOUBLE)),
        ('p00530_n', CAST(p00530_n AS DOUBLE)),
        ('p00535_kg', CAST(p00535_kg AS DOUBLE)),
        ('p00535_gse', CAST(p00535_gse AS DOUBLE)),
        ('p00535_n', CAST(p00535_n AS DOUBLE)),
        ('p00600_kg', CAST(p00600_kg AS DOUBLE)),
        ('p00600_gse', CAST(p00600_gse AS DOUBLE)),
        ('p00600_n', CAST(p00600_n AS DOUBLE)),
        ('p00610_kg', CAST(p00610_kg AS DOUBLE)),
        ('p00610_gse', CAST(p00610_gse AS DOUBLE)),
        ('p00610_n', CAST(p00610_n AS DOUBLE)),
        ('p00625_kg', CAST(p00625_kg AS DOUBLE)),
        ('p00625_gse', CAST(p00625_gse AS DOUBLE)),
        ('p00625_n', CAST(p00625_n AS DOUBLE)),
        ('p00630_kg', CAST(p00630_kg AS DOUBLE)),
        ('p00630_gse', CAST(p00630_gse AS DOUBLE)),
        ('p00630_n', CAST(p00630_n AS DOUBLE)),
        ('p00665_kg', CAST(p00665_kg AS DOUBLE)),
        ('p00665_gse', CAST(p00665_gse AS DOUBLE)),
        ('p00665_n', CAST(p00665_n AS DOUBLE)),
        ('p00666_kg', CAST(p00666_kg AS DOUBLE)),
        ('p00666_gse', CAST(p00666_gse AS DOUBLE)),
        ('p00666_n', CAST(p00666_n AS DOUBLE)),
        ('p00667_kg', CAST(p00667_kg AS DOUBLE)),
        ('p00667_gse', CAST(p00667_gse AS DOUBLE)),
        ('p00667_n', CAST(p00667_n AS DOUBLE)),
        ('p00946_kg', CAST(p00946_kg AS DOUBLE)),
        ('p00946_gse', CAST(p00946_gse AS DOUBLE)),
        ('p00946_n', CAST(p00946_n AS DOUBLE)),
        ('p80154_kg', CAST(p80154_kg AS DOUBLE)),
        ('p80154_gse', CAST(p80154_gse AS DOUBLE)),
        ('p80154_n', CAST(p80154_n AS DOUBLE)),
        ('p99220_kg', CAST(p99220_kg AS DOUBLE)),
        ('p99220_gse', CAST(p99220_gse AS DOUBLE)),
        ('p99220_n', CAST(p99220_n AS DOUBLE)),
        ('p01045_kg', CAST(p01045_kg AS DOUBLE)),
        ('p01045_gse', CAST(p01045_gse AS DOUBLE)),
        ('p01045_n', CAST(p01045_n AS DOUBLE)),
        ('mean_flow_cms', CAST(mean_flow_cms AS DOUBLE))) u(col, value)
GROUP BY col
UNION ALL
SELECT 'year_list', count(*), count(DISTINCT year), NULL, list_sort(list(DISTINCT year)) FROM annual_loads
