-- Every landed file per feed table, with the parts of its name when well formed.
WITH files AS (
  SELECT 'payment_feed' AS feed_table, source_file, COUNT(*) AS rows FROM payment_feed GROUP BY source_file
  UNION ALL SELECT 'ledger_feed', source_file, COUNT(*) FROM ledger_feed GROUP BY source_file
  UNION ALL SELECT 'clearing_feed', source_file, COUNT(*) FROM clearing_feed GROUP BY source_file
  UNION ALL SELECT 'settlement_feed', source_file, COUNT(*) FROM settlement_feed GROUP BY source_file
), parts AS (
  SELECT *,
    regexp_full_match(source_file, '(payments|ledger_entries|clearing|settlement)_([0-9]{4}-[0-9]{2}-[0-9]{2})_(B([0-9]{8})[0-9]{3})_v([0-9]+)\.csv') AS m,
    regexp_extract(source_file, '^(payments|ledger_entries|clearing|settlement)_([0-9]{4}-[0-9]{2}-[0-9]{2})_(B([0-9]{8})[0-9]{3})_v([0-9]+)\.csv$', 1) AS g_dataset,
    TRY_CAST(regexp_extract(source_file, '^(payments|ledger_entries|clearing|settlement)_([0-9]{4}-[0-9]{2}-[0-9]{2})_(B([0-9]{8})[0-9]{3})_v([0-9]+)\.csv$', 2) AS DATE) AS g_file_date,
    regexp_extract(source_file, '^(payments|ledger_entries|clearing|settlement)_([0-9]{4}-[0-9]{2}-[0-9]{2})_(B([0-9]{8})[0-9]{3})_v([0-9]+)\.csv$', 3) AS g_batch,
    CAST(try_strptime(regexp_extract(source_file, '^(payments|ledger_entries|clearing|settlement)_([0-9]{4}-[0-9]{2}-[0-9]{2})_(B([0-9]{8})[0-9]{3})_v([0-9]+)\.csv$', 4), '%Y%m%d') AS DATE) AS g_batch_date,
    TRY_CAST(regexp_extract(source_file, '^(payments|ledger_entries|clearing|settlement)_([0-9]{4}-[0-9]{2}-[0-9]{2})_(B([0-9]{8})[0-9]{3})_v([0-9]+)\.csv$', 5) AS INTEGER) AS g_version
  FROM files
), judged AS (
  SELECT *, COALESCE(m AND g_file_date IS NOT NULL AND g_batch_date IS NOT NULL AND g_version IS NOT NULL, false) AS ok
  FROM parts
)
SELECT feed_table, source_file,
  CASE WHEN ok THEN g_dataset END AS dataset, CASE WHEN ok THEN g_file_date END AS file_date,
  CASE WHEN ok THEN g_batch END AS batch_id, CASE WHEN ok THEN g_version END AS version,
  CASE WHEN ok THEN g_batch_date END AS batch_date, ok AS well_formed, rows
FROM judged
