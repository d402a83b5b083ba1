-- Merchant onboarding verdicts, first failing check wins.
SELECT merchant_id, upper(country) AS country_normalized,
  CASE WHEN NOT COALESCE(regexp_full_match(mcc, '[0-9]{4}'), false) THEN 'INVALID_MCC'
       WHEN NOT COALESCE(regexp_full_match(upper(country), '[A-Z]{2}'), false) THEN 'INVALID_COUNTRY'
       WHEN NOT COALESCE(settlement_currency IN ('JPY', 'USD', 'EUR', 'INR'), false) THEN 'UNKNOWN_CURRENCY'
       ELSE 'ACCEPTED' END AS verdict
FROM merchants
