-- Merchant revenue mart over the validated clearing records (see silver_clearing.sql).
WITH typed AS (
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
), tagged AS (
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
  FROM typed
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY clearing_record_id ORDER BY
    ingested_at DESC, source_file ASC, batch_id ASC NULLS FIRST, correlation_id ASC NULLS FIRST,
    payment_id ASC NULLS FIRST, acquirer_id ASC NULLS FIRST, issuer_id ASC NULLS FIRST,
    merchant_id ASC NULLS FIRST, t_gross ASC NULLS FIRST, t_inter ASC NULLS FIRST,
    t_scheme ASC NULLS FIRST, t_margin ASC NULLS FIRST, t_net ASC NULLS FIRST,
    currency ASC NULLS FIRST, transaction_type ASC NULLS FIRST, t_bd ASC NULLS FIRST,
    t_cleared ASC NULLS FIRST, t_version ASC NULLS FIRST) AS rn
  FROM tagged WHERE reason IS NULL
)
, silver AS (SELECT clearing_record_id, batch_id, correlation_id, payment_id, acquirer_id, issuer_id, merchant_id,
  t_gross AS gross_amount, t_inter AS interchange_fee, t_scheme AS scheme_fee,
  t_margin AS acquirer_margin, t_net AS net_to_merchant, currency, transaction_type,
  t_bd AS business_date, t_cleared AS cleared_at, t_version AS schema_version, source_file, ingested_at
FROM ranked WHERE rn = 1)
SELECT merchant_id, business_date, currency, batch_id,
  COUNT(*) AS transaction_count,
  COUNT(*) FILTER (WHERE transaction_type = 'PURCHASE') AS purchase_count,
  COUNT(*) FILTER (WHERE transaction_type = 'REFUND') AS refund_count,
  SUM(gross_amount) AS gross_amount, SUM(interchange_fee) AS interchange_fee,
  SUM(scheme_fee) AS scheme_fee, SUM(acquirer_margin) AS acquirer_margin,
  SUM(net_to_merchant) AS net_to_merchant,
  list_sort(list_distinct(list(source_file))) AS source_files
FROM silver GROUP BY merchant_id, business_date, currency, batch_id
