-- Account opening verdicts: unknown customer, negative opening balance, else accepted.
SELECT a.account_id,
  CASE WHEN c.customer_id IS NULL THEN 'UNKNOWN_CUSTOMER'
       WHEN a.balance < 0 THEN 'NEGATIVE_BALANCE' ELSE 'ACCEPTED' END AS verdict,
  CASE WHEN c.customer_id IS NOT NULL AND a.balance >= 0 THEN 'ACTIVE' END AS status_after
FROM accounts a
LEFT JOIN (SELECT DISTINCT customer_id FROM cardholders) c ON a.customer_id = c.customer_id
