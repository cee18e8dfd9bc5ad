-- merge_legacy_modern: the merged rows that back-filling stores.
SELECT * FROM {backfill_legacy}
