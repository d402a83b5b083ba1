-- Validated payments without card tokens, every merchant entitled (see silver_payments.sql).
WITH typed AS (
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
), tagged AS (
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
  FROM typed
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY payment_id ORDER BY
    ingested_at DESC, source_file ASC, correlation_id ASC NULLS FIRST, merchant_id ASC NULLS FIRST,
    terminal_id ASC NULLS FIRST, card_token ASC NULLS FIRST, pan_masked ASC NULLS FIRST,
    card_scheme ASC NULLS FIRST, t_amount ASC NULLS FIRST, currency ASC NULLS FIRST,
    t_auth ASC NULLS FIRST, t_cap ASC NULLS FIRST, t_ref ASC NULLS FIRST, status ASC NULLS FIRST,
    mcc ASC NULLS FIRST, auth_code ASC NULLS FIRST, risk_decision ASC NULLS FIRST,
    t_risk ASC NULLS FIRST, decline_reason ASC NULLS FIRST, t_created ASC NULLS FIRST,
    t_authorized ASC NULLS FIRST, t_captured ASC NULLS FIRST, t_bd ASC NULLS FIRST,
    batch_id ASC NULLS FIRST, t_version ASC NULLS FIRST) AS rn
  FROM tagged WHERE reason IS NULL
)
, silver AS (SELECT payment_id, correlation_id, merchant_id, terminal_id, card_token, pan_masked, card_scheme,
  t_amount AS amount, currency, t_auth AS authorized_amount, t_cap AS captured_amount,
  t_ref AS refunded_amount, status, mcc, auth_code, risk_decision, t_risk AS risk_score,
  decline_reason, t_created AS created_at, t_authorized AS authorized_at, t_captured AS captured_at,
  t_bd AS business_date, batch_id, t_version AS schema_version, source_file, ingested_at
FROM ranked WHERE rn = 1)
SELECT payment_id, merchant_id, pan_masked, card_scheme, amount, currency, status, business_date
FROM silver
