-- Well-named files dated before the date inside their batch id, assigned to the later date.
WITH files AS (
  SELECT DISTINCT source_file FROM (
    SELECT source_file FROM payment_feed UNION ALL SELECT source_file FROM ledger_feed
    UNION ALL SELECT source_file FROM clearing_feed UNION ALL SELECT source_file FROM settlement_feed)
), parts AS (
  SELECT source_file,
    TRY_CAST(regexp_extract(source_file, '^(payments|ledger_entries|clearing|settlement)_([0-9]{4}-[0-9]{2}-[0-9]{2})_(B([0-9]{8})[0-9]{3})_v([0-9]+)\.csv$', 2) AS DATE) AS file_date,
    CAST(try_strptime(regexp_extract(source_file, '^(payments|ledger_entries|clearing|settlement)_([0-9]{4}-[0-9]{2}-[0-9]{2})_(B([0-9]{8})[0-9]{3})_v([0-9]+)\.csv$', 4), '%Y%m%d') AS DATE) AS batch_date,
    TRY_CAST(regexp_extract(source_file, '^(payments|ledger_entries|clearing|settlement)_([0-9]{4}-[0-9]{2}-[0-9]{2})_(B([0-9]{8})[0-9]{3})_v([0-9]+)\.csv$', 5) AS INTEGER) AS version
  FROM files
  WHERE regexp_full_match(source_file, '(payments|ledger_entries|clearing|settlement)_([0-9]{4}-[0-9]{2}-[0-9]{2})_(B([0-9]{8})[0-9]{3})_v([0-9]+)\.csv')
)
SELECT source_file, file_date, batch_date, file_date < batch_date AS is_late,
  greatest(file_date, batch_date) AS assigned_date
FROM parts WHERE file_date IS NOT NULL AND batch_date IS NOT NULL AND version IS NOT NULL
