-- Relations whose non-null foreign key has no parent row.
WITH o AS (
  SELECT 'accounts.customer_id' AS relation, customer_id AS k FROM accounts
    WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM cardholders WHERE customer_id IS NOT NULL)
  UNION ALL SELECT 'cards.account_id', account_id FROM cards
    WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)
  UNION ALL SELECT 'terminals.merchant_id', merchant_id FROM terminals
    WHERE merchant_id IS NOT NULL AND merchant_id NOT IN (SELECT merchant_id FROM merchants WHERE merchant_id IS NOT NULL)
  UNION ALL SELECT 'payment_commands.card_id', card_id FROM payment_commands
    WHERE card_id IS NOT NULL AND card_id NOT IN (SELECT card_id FROM cards WHERE card_id IS NOT NULL)
  UNION ALL SELECT 'payment_commands.merchant_id', merchant_id FROM payment_commands
    WHERE merchant_id IS NOT NULL AND merchant_id NOT IN (SELECT merchant_id FROM merchants WHERE merchant_id IS NOT NULL)
  UNION ALL SELECT 'payment_commands.terminal_id', terminal_id FROM payment_commands
    WHERE terminal_id IS NOT NULL AND terminal_id NOT IN (SELECT terminal_id FROM terminals WHERE terminal_id IS NOT NULL)
  UNION ALL SELECT 'card_requests.card_id', card_id FROM card_requests
    WHERE card_id IS NOT NULL AND card_id NOT IN (SELECT card_id FROM cards WHERE card_id IS NOT NULL)
  UNION ALL SELECT 'card_requests.account_id', account_id FROM card_requests
    WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)
)
SELECT relation, COUNT(*) AS orphan_rows, COUNT(DISTINCT k) AS orphan_keys FROM o GROUP BY relation
