-- Journals whose validated legs do not balance per currency (see silver_ledger.sql).
WITH typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(amount, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(amount AS DECIMAL(18,4)) END AS t_amount,
    CASE WHEN regexp_full_match(posted_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(posted_at, '%Y-%m-%dT%H:%M:%SZ') END AS t_posted,
    CASE WHEN regexp_full_match(business_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(business_date AS DATE) END AS t_bd,
    CASE WHEN regexp_full_match(schema_version, '-?[0-9]+') THEN TRY_CAST(schema_version AS INTEGER) END AS t_version
  FROM ledger_feed
), tagged AS (
  SELECT *, CASE
    WHEN _rescued_data IS NOT NULL OR entry_id IS NULL THEN 'MALFORMED_ROW'
    WHEN journal_id IS NULL OR amount IS NULL OR direction IS NULL THEN 'MISSING_REQUIRED_FIELD'
    WHEN currency NOT IN ('JPY', 'USD', 'EUR', 'INR') THEN 'UNKNOWN_CURRENCY'
    WHEN amount IS NOT NULL AND NOT regexp_full_match(amount, '-?[0-9]+(\.[0-9]+)?') THEN 'MALFORMED_AMOUNT'
    WHEN t_amount < 0 THEN 'NEGATIVE_AMOUNT'
    WHEN currency = 'JPY' AND regexp_matches(amount, '\.[0-9]*[1-9]') THEN 'INVALID_MINOR_UNITS'
    WHEN direction NOT IN ('DEBIT', 'CREDIT') THEN 'UNKNOWN_DIRECTION'
    WHEN (amount IS NOT NULL AND t_amount IS NULL) OR (posted_at IS NOT NULL AND t_posted IS NULL)
      OR (business_date IS NOT NULL AND t_bd IS NULL) OR (schema_version IS NOT NULL AND t_version IS NULL)
      THEN 'UNCASTABLE_VALUE'
  END AS reason
  FROM typed
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY entry_id ORDER BY
    ingested_at DESC, source_file ASC, journal_id ASC NULLS FIRST, correlation_id ASC NULLS FIRST,
    payment_id ASC NULLS FIRST, account_code ASC NULLS FIRST, account_type ASC NULLS FIRST,
    direction ASC NULLS FIRST, t_amount ASC NULLS FIRST, currency ASC NULLS FIRST,
    journal_type ASC NULLS FIRST, t_posted ASC NULLS FIRST, t_bd ASC NULLS FIRST,
    batch_id ASC NULLS FIRST, t_version ASC NULLS FIRST) AS rn
  FROM tagged WHERE reason IS NULL
)
, silver AS (SELECT entry_id, journal_id, correlation_id, payment_id, account_code, account_type, direction,
  t_amount AS amount, currency, journal_type, t_posted AS posted_at, t_bd AS business_date,
  batch_id, t_version AS schema_version, source_file, ingested_at
FROM ranked WHERE rn = 1)
SELECT journal_id, currency, debits, credits, debits - credits AS imbalance FROM (
  SELECT journal_id, currency,
    COALESCE(SUM(amount) FILTER (WHERE direction = 'DEBIT'), 0) AS debits,
    COALESCE(SUM(amount) FILTER (WHERE direction = 'CREDIT'), 0) AS credits
  FROM silver GROUP BY journal_id, currency)
WHERE debits - credits <> 0
