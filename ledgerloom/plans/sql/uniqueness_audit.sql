-- Values of must-be-unique keys that occur more than once (nulls ignored).
WITH k AS (
  SELECT 'email' AS "check", lower(email) AS key_value FROM cardholders
  UNION ALL SELECT 'card_token', card_token FROM cards
  UNION ALL SELECT 'terminal_ref', merchant_id || '|' || terminal_ref FROM terminals
  UNION ALL SELECT 'command_id', command_id FROM payment_commands
  UNION ALL SELECT 'idempotency_key', idem_key || '|' || endpoint FROM api_requests WHERE succeeded
)
SELECT "check", key_value, COUNT(*) AS occurrences FROM k
WHERE key_value IS NOT NULL GROUP BY "check", key_value HAVING COUNT(*) > 1
