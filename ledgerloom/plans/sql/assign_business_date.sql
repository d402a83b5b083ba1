-- Tokyo business date (22:00 cut-off), before-cut-off flag and UTC bounds per command.
WITH c AS (SELECT DISTINCT ON (command_id) command_id, ts FROM payment_commands),
d AS (
  SELECT command_id, ts,
    CAST(floor((epoch_us(ts) + CAST(11 * 3600 AS BIGINT) * 1000000) / 86400000000) AS INTEGER) AS day_no,
    ((epoch_us(ts) + CAST(9 * 3600 AS BIGINT) * 1000000) % 86400000000) < CAST(22 * 3600 AS BIGINT) * 1000000 AS before_cutoff
  FROM c
)
SELECT command_id, ts, DATE '1970-01-01' + day_no AS business_date, before_cutoff,
  to_timestamp(day_no * 86400 + 13 * 3600 - 86400) AS day_start,
  to_timestamp(day_no * 86400 + 13 * 3600) AS day_end
FROM d
