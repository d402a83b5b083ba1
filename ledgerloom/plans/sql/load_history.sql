-- One entry per (file, load time) in the raw tables, with its batch ids and load count.
WITH rows AS (
  SELECT source_file, ingested_at, batch_id FROM payment_feed
  UNION ALL SELECT source_file, ingested_at, batch_id FROM ledger_feed
  UNION ALL SELECT source_file, ingested_at, batch_id FROM clearing_feed
  UNION ALL SELECT source_file, ingested_at, batch_id FROM settlement_feed
), loads AS (
  SELECT source_file, ingested_at, COUNT(*) AS rows,
    COALESCE(list_sort(list_distinct(list(batch_id) FILTER (WHERE batch_id IS NOT NULL))), []) AS batch_ids
  FROM rows GROUP BY source_file, ingested_at
)
SELECT NULLIF(regexp_extract(source_file, '^(payments|ledger_entries|clearing|settlement)_', 1), '') AS dataset,
  source_file, ingested_at, rows, batch_ids,
  COUNT(*) OVER (PARTITION BY source_file) AS loads_of_file
FROM loads
