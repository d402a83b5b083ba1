-- Whether each card can pay on 2026-10-01, and why not.
WITH c AS (
  SELECT card_id, status,
    CASE WHEN expiry_month BETWEEN 1 AND 12 AND expiry_year BETWEEN 1 AND 9999
         THEN last_day(make_date(expiry_year, expiry_month, 1)) END AS last_valid_day
  FROM cards
)
SELECT card_id, last_valid_day,
  status = 'ACTIVE' AND COALESCE(DATE '2026-10-01' <= last_valid_day, false) AS usable,
  CASE WHEN status = 'ACTIVE' AND COALESCE(DATE '2026-10-01' <= last_valid_day, false) THEN NULL
       WHEN status <> 'ACTIVE' THEN 'NOT_ACTIVE' ELSE 'EXPIRED' END AS reason
FROM c
