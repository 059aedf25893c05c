-- The latest posting of every (account, currency) line over the whole ledger.
WITH p AS (
  SELECT DISTINCT txn_id, account_id, NULLIF(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), '') AS currency,
         txn_time, balance
  FROM ledger WHERE txn_time IS NOT NULL)
SELECT account_id, currency, txn_id, txn_time, balance FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id, currency ORDER BY txn_time DESC, txn_id DESC) AS rn FROM p)
WHERE rn = 1
