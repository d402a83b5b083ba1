-- Net positions sum to zero per date, currency and batch (see silver_settlement.sql).
WITH typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(business_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(business_date AS DATE) END AS t_bd,
    CASE WHEN regexp_full_match(gross_debits, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(gross_debits AS DECIMAL(18,4)) END AS t_debits,
    CASE WHEN regexp_full_match(gross_credits, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(gross_credits AS DECIMAL(18,4)) END AS t_credits,
    CASE WHEN regexp_full_match(net_amount, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(net_amount AS DECIMAL(18,4)) END AS t_net,
    CASE WHEN regexp_full_match(transaction_count, '-?[0-9]+') THEN TRY_CAST(transaction_count AS INTEGER) END AS t_count,
    CASE WHEN regexp_full_match(executed_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(executed_at, '%Y-%m-%dT%H:%M:%SZ') END AS t_executed,
    CASE WHEN regexp_full_match(schema_version, '-?[0-9]+') THEN TRY_CAST(schema_version AS INTEGER) END AS t_version
  FROM settlement_feed
), tagged AS (
  SELECT *, CASE
    WHEN _rescued_data IS NOT NULL OR settlement_id IS NULL THEN 'MALFORMED_ROW'
    WHEN currency NOT IN ('JPY', 'USD', 'EUR', 'INR') THEN 'UNKNOWN_CURRENCY'
    WHEN net_amount IS NOT NULL AND NOT regexp_full_match(net_amount, '-?[0-9]+(\.[0-9]+)?') THEN 'MALFORMED_AMOUNT'
    WHEN participant_type NOT IN ('ACQUIRER', 'ISSUER', 'NETWORK') THEN 'UNKNOWN_PARTICIPANT_TYPE'
    WHEN status NOT IN ('PENDING', 'APPROVED', 'EXECUTED', 'FAILED') THEN 'UNKNOWN_STATUS'
    WHEN regexp_full_match(net_amount, '-?[0-9]+(\.[0-9]+)?') AND t_debits - t_credits <> t_net THEN 'NET_DOES_NOT_RECONCILE'
    WHEN status = 'EXECUTED' AND (executed_at IS NULL OR executed_at = '') THEN 'EXECUTED_WITHOUT_TIMESTAMP'
    WHEN (business_date IS NOT NULL AND t_bd IS NULL) OR (gross_debits IS NOT NULL AND t_debits IS NULL)
      OR (gross_credits IS NOT NULL AND t_credits IS NULL) OR (net_amount IS NOT NULL AND t_net IS NULL)
      OR (transaction_count IS NOT NULL AND t_count IS NULL) OR (executed_at IS NOT NULL AND t_executed IS NULL)
      OR (schema_version IS NOT NULL AND t_version IS NULL) THEN 'UNCASTABLE_VALUE'
  END AS reason
  FROM typed
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY participant_id, participant_type, t_bd, currency, batch_id ORDER BY
    ingested_at DESC, source_file ASC, settlement_id ASC NULLS FIRST, t_debits ASC NULLS FIRST,
    t_credits ASC NULLS FIRST, t_net ASC NULLS FIRST, t_count ASC NULLS FIRST, status ASC NULLS FIRST,
    t_executed ASC NULLS FIRST, t_version ASC NULLS FIRST) AS rn
  FROM tagged WHERE reason IS NULL
)
, silver AS (SELECT settlement_id, batch_id, participant_id, participant_type, t_bd AS business_date,
  t_debits AS gross_debits, t_credits AS gross_credits, t_net AS net_amount, currency,
  t_count AS transaction_count, status, t_executed AS executed_at, t_version AS schema_version,
  source_file, ingested_at
FROM ranked WHERE rn = 1)
, positions AS (
  SELECT participant_id, participant_type, business_date, currency, batch_id, SUM(net_amount) AS net_amount
  FROM silver GROUP BY participant_id, participant_type, business_date, currency, batch_id
)
SELECT business_date, currency, batch_id, SUM(net_amount) AS net_total, COUNT(*) AS participants,
  COALESCE(bool_or(participant_type = 'NETWORK'), false) AS has_network,
  COALESCE(SUM(net_amount) = 0, false) AND COALESCE(bool_or(participant_type = 'NETWORK'), false) AS conserved
FROM positions GROUP BY business_date, currency, batch_id
