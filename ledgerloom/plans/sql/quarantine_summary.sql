-- Rejected rows per feed and reason (the rules of silver_*.sql).
WITH p_typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(amount, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(amount AS DECIMAL(18,4)) END AS t_amount,
    CASE WHEN regexp_full_match(authorized_amount, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(authorized_amount AS DECIMAL(18,4)) END AS t_auth,
    CASE WHEN regexp_full_match(captured_amount, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(captured_amount AS DECIMAL(18,4)) END AS t_cap,
    CASE WHEN regexp_full_match(refunded_amount, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(refunded_amount AS DECIMAL(18,4)) END AS t_ref,
    CASE WHEN regexp_full_match(risk_score, '-?[0-9]+') THEN TRY_CAST(risk_score AS INTEGER) END AS t_risk,
    CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') END AS t_created,
    CASE WHEN regexp_full_match(authorized_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(authorized_at, '%Y-%m-%dT%H:%M:%SZ') END AS t_authorized,
    CASE WHEN regexp_full_match(captured_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(captured_at, '%Y-%m-%dT%H:%M:%SZ') END AS t_captured,
    CASE WHEN regexp_full_match(business_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(business_date AS DATE) END AS t_bd,
    CASE WHEN regexp_full_match(schema_version, '-?[0-9]+') THEN TRY_CAST(schema_version AS INTEGER) END AS t_version
  FROM payment_feed
), p_tagged AS (
  SELECT *, CASE
    WHEN _rescued_data IS NOT NULL OR payment_id IS NULL THEN 'MALFORMED_ROW'
    WHEN amount IS NULL OR currency IS NULL OR status IS NULL THEN 'MISSING_REQUIRED_FIELD'
    WHEN NOT regexp_full_match(pan_masked, '[0-9]{6}\*{4,9}[0-9]{4}') THEN 'UNMASKED_PAN'
    WHEN currency NOT IN ('JPY', 'USD', 'EUR', 'INR') THEN 'UNKNOWN_CURRENCY'
    WHEN amount IS NOT NULL AND NOT regexp_full_match(amount, '-?[0-9]+(\.[0-9]+)?') THEN 'MALFORMED_AMOUNT'
    WHEN t_amount < 0 THEN 'NEGATIVE_AMOUNT'
    WHEN currency = 'JPY' AND regexp_matches(amount, '\.[0-9]*[1-9]') THEN 'INVALID_MINOR_UNITS'
    WHEN status NOT IN ('RECEIVED', 'VALIDATED', 'RISK_CHECK', 'AUTHORIZED', 'CAPTURED', 'CLEARED',
                        'SETTLED', 'DECLINED', 'REVERSED', 'EXPIRED', 'REFUNDED', 'FAILED') THEN 'UNKNOWN_STATUS'
    WHEN status = 'DECLINED' AND (decline_reason IS NULL OR decline_reason = '') THEN 'MISSING_DECLINE_REASON'
    WHEN t_auth > t_amount THEN 'AUTHORIZED_EXCEEDS_REQUESTED'
    WHEN t_cap > t_auth THEN 'CAPTURED_EXCEEDS_AUTHORIZED'
    WHEN t_ref > t_cap THEN 'REFUNDED_EXCEEDS_CAPTURED'
    WHEN created_at IS NOT NULL AND NOT regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN 'MALFORMED_TIMESTAMP'
    WHEN business_date IS NOT NULL AND NOT regexp_full_match(business_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'MALFORMED_BUSINESS_DATE'
    WHEN (amount IS NOT NULL AND t_amount IS NULL) OR (authorized_amount IS NOT NULL AND t_auth IS NULL)
      OR (captured_amount IS NOT NULL AND t_cap IS NULL) OR (refunded_amount IS NOT NULL AND t_ref IS NULL)
      OR (risk_score IS NOT NULL AND t_risk IS NULL) OR (created_at IS NOT NULL AND t_created IS NULL)
      OR (authorized_at IS NOT NULL AND t_authorized IS NULL) OR (captured_at IS NOT NULL AND t_captured IS NULL)
      OR (business_date IS NOT NULL AND t_bd IS NULL) OR (schema_version IS NOT NULL AND t_version IS NULL)
      THEN 'UNCASTABLE_VALUE'
  END AS reason
  FROM p_typed
),
l_typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(amount, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(amount AS DECIMAL(18,4)) END AS t_amount,
    CASE WHEN regexp_full_match(posted_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(posted_at, '%Y-%m-%dT%H:%M:%SZ') END AS t_posted,
    CASE WHEN regexp_full_match(business_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(business_date AS DATE) END AS t_bd,
    CASE WHEN regexp_full_match(schema_version, '-?[0-9]+') THEN TRY_CAST(schema_version AS INTEGER) END AS t_version
  FROM ledger_feed
), l_tagged AS (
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
  FROM l_typed
),
c_typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(gross_amount, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(gross_amount AS DECIMAL(18,4)) END AS t_gross,
    CASE WHEN regexp_full_match(interchange_fee, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(interchange_fee AS DECIMAL(18,4)) END AS t_inter,
    CASE WHEN regexp_full_match(scheme_fee, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(scheme_fee AS DECIMAL(18,4)) END AS t_scheme,
    CASE WHEN regexp_full_match(acquirer_margin, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(acquirer_margin AS DECIMAL(18,4)) END AS t_margin,
    CASE WHEN regexp_full_match(net_to_merchant, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(net_to_merchant AS DECIMAL(18,4)) END AS t_net,
    CASE WHEN regexp_full_match(business_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(business_date AS DATE) END AS t_bd,
    CASE WHEN regexp_full_match(cleared_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(cleared_at, '%Y-%m-%dT%H:%M:%SZ') END AS t_cleared,
    CASE WHEN regexp_full_match(schema_version, '-?[0-9]+') THEN TRY_CAST(schema_version AS INTEGER) END AS t_version
  FROM clearing_feed
), c_tagged AS (
  SELECT *, CASE
    WHEN _rescued_data IS NOT NULL OR clearing_record_id IS NULL THEN 'MALFORMED_ROW'
    WHEN currency NOT IN ('JPY', 'USD', 'EUR', 'INR') THEN 'UNKNOWN_CURRENCY'
    WHEN gross_amount IS NOT NULL AND NOT regexp_full_match(gross_amount, '-?[0-9]+(\.[0-9]+)?') THEN 'MALFORMED_AMOUNT'
    WHEN transaction_type NOT IN ('PURCHASE', 'REFUND') THEN 'UNKNOWN_TRANSACTION_TYPE'
    WHEN regexp_full_match(gross_amount, '-?[0-9]+(\.[0-9]+)?') AND t_inter + t_scheme + t_margin + t_net <> t_gross THEN 'FEE_RECONCILIATION_FAILED'
    WHEN (gross_amount IS NOT NULL AND t_gross IS NULL) OR (interchange_fee IS NOT NULL AND t_inter IS NULL)
      OR (scheme_fee IS NOT NULL AND t_scheme IS NULL) OR (acquirer_margin IS NOT NULL AND t_margin IS NULL)
      OR (net_to_merchant IS NOT NULL AND t_net IS NULL) OR (business_date IS NOT NULL AND t_bd IS NULL)
      OR (cleared_at IS NOT NULL AND t_cleared IS NULL) OR (schema_version IS NOT NULL AND t_version IS NULL)
      THEN 'UNCASTABLE_VALUE'
  END AS reason
  FROM c_typed
),
s_typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(business_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(business_date AS DATE) END AS t_bd,
    CASE WHEN regexp_full_match(gross_debits, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(gross_debits AS DECIMAL(18,4)) END AS t_debits,
    CASE WHEN regexp_full_match(gross_credits, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(gross_credits AS DECIMAL(18,4)) END AS t_credits,
    CASE WHEN regexp_full_match(net_amount, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(net_amount AS DECIMAL(18,4)) END AS t_net,
    CASE WHEN regexp_full_match(transaction_count, '-?[0-9]+') THEN TRY_CAST(transaction_count AS INTEGER) END AS t_count,
    CASE WHEN regexp_full_match(executed_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(executed_at, '%Y-%m-%dT%H:%M:%SZ') END AS t_executed,
    CASE WHEN regexp_full_match(schema_version, '-?[0-9]+') THEN TRY_CAST(schema_version AS INTEGER) END AS t_version
  FROM settlement_feed
), s_tagged AS (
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
  FROM s_typed
)
SELECT dataset, reason, COUNT(*) AS rows FROM (
SELECT 'payments' AS dataset, reason FROM p_tagged WHERE reason IS NOT NULL
  UNION ALL SELECT 'ledger_entries' AS dataset, reason FROM l_tagged WHERE reason IS NOT NULL
  UNION ALL SELECT 'clearing' AS dataset, reason FROM c_tagged WHERE reason IS NOT NULL
  UNION ALL SELECT 'settlement' AS dataset, reason FROM s_tagged WHERE reason IS NOT NULL
) GROUP BY dataset, reason
