-- Each merchant with its sorted terminal ids and how many are active.
SELECT m.merchant_id,
  COALESCE(len(t.terminals), 0) AS terminal_count,
  COALESCE(t.active_terminals, 0) AS active_terminals,
  COALESCE(t.terminals, CAST([] AS VARCHAR[])) AS terminals
FROM merchants m
LEFT JOIN (
  SELECT merchant_id, list_sort(list(terminal_id)) AS terminals,
         COUNT(*) FILTER (WHERE status = 'ACTIVE') AS active_terminals
  FROM terminals GROUP BY merchant_id
) t ON m.merchant_id = t.merchant_id
