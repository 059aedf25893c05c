-- Per account, currency and month: postings, first and last time, month-end balance.
WITH post AS (
  SELECT DISTINCT txn_id, account_id, NULLIF(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), '') AS currency, txn_time, balance, loaded_at
  FROM ledger WHERE txn_time IS NOT NULL)
SELECT account_id, currency, date_trunc('month', txn_time)::DATE AS month, count(*) AS postings,
       min(txn_time) AS first_time, max(txn_time) AS last_time,
       arg_max_null(balance, (txn_time, txn_id)) AS last_balance
FROM post GROUP BY ALL
