-- Each account's latest posting in any currency (as of 2024-06-30, cut-off at midnight).
WITH post AS (
  SELECT DISTINCT txn_id, account_id, NULLIF(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), '') AS currency, txn_time, balance, loaded_at
  FROM ledger WHERE txn_time IS NOT NULL)
SELECT account_id, txn_id, txn_time, currency, balance FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY txn_time DESC, txn_id DESC) AS rn
  FROM post WHERE txn_time <= TIMESTAMP '2024-06-30 00:00:00') WHERE rn = 1
