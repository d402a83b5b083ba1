-- Whole-file verdict for every well-named landed file: any row whose batch id or
-- schema version contradicts the name refuses the file; nulls pass.
WITH rows AS (
  SELECT source_file, batch_id, schema_version FROM payment_feed
  UNION ALL SELECT source_file, batch_id, schema_version FROM ledger_feed
  UNION ALL SELECT source_file, batch_id, schema_version FROM clearing_feed
  UNION ALL SELECT source_file, batch_id, schema_version FROM settlement_feed
), named AS (
  SELECT *, regexp_extract(source_file, '^(payments|ledger_entries|clearing|settlement)_([0-9]{4}-[0-9]{2}-[0-9]{2})_(B([0-9]{8})[0-9]{3})_v([0-9]+)\.csv$', 3) AS name_batch,
    regexp_full_match(source_file, '(payments|ledger_entries|clearing|settlement)_([0-9]{4}-[0-9]{2}-[0-9]{2})_(B([0-9]{8})[0-9]{3})_v([0-9]+)\.csv')
      AND TRY_CAST(regexp_extract(source_file, '_([0-9]{4}-[0-9]{2}-[0-9]{2})_B', 1) AS DATE) IS NOT NULL
      AND try_strptime(regexp_extract(source_file, '_B([0-9]{8})[0-9]{3}_v', 1), '%Y%m%d') IS NOT NULL
      AND TRY_CAST(regexp_extract(source_file, '_v([0-9]+)\.csv$', 1) AS INTEGER) IS NOT NULL AS ok
  FROM rows
), per AS (
  SELECT source_file, COUNT(*) AS rows,
    COUNT(*) FILTER (WHERE batch_id IS NOT NULL AND batch_id <> name_batch) AS bad_batch_rows,
    COUNT(*) FILTER (WHERE schema_version IS NOT NULL AND schema_version <> '1') AS bad_version_rows
  FROM named WHERE ok GROUP BY source_file
)
SELECT *, CASE WHEN bad_batch_rows > 0 OR bad_version_rows > 0 THEN 'REFUSE' ELSE 'ACCEPT' END AS verdict
FROM per
