-- rebuild_stored_tables: size, sites and dates of each stored table.
SELECT 'observations' AS table_name, count(*) AS n_rows, count(DISTINCT site_id) AS n_sites,
       min(sample_date) AS first_date, max(sample_date) AS last_date
FROM {harmonise_observations}
UNION ALL
SELECT 'site_values', count(*), count(DISTINCT site_id), min(sample_date), max(sample_date) FROM {pivot_values_flags}
UNION ALL
SELECT 'model_input', count(*), count(DISTINCT gage), min(sample_date), max(sample_date) FROM {backfill_legacy}
