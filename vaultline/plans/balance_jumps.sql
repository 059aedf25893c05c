-- The 1000 largest dong changes between consecutive postings of a line.
WITH p AS (
  SELECT DISTINCT txn_id, account_id, NULLIF(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), '') AS currency, txn_time, balance
  FROM ledger WHERE txn_time IS NOT NULL),
s AS (
  SELECT *, lag(balance) OVER w AS prev_balance, lag(txn_id) OVER w AS prev_id
  FROM p WINDOW w AS (PARTITION BY account_id, currency ORDER BY txn_time, txn_id)),
j AS (
  SELECT txn_id, account_id, currency, txn_time, CAST(balance - prev_balance AS DECIMAL(19,2)) AS change
  FROM s WHERE prev_id IS NOT NULL AND balance IS NOT NULL AND prev_balance IS NOT NULL),
r AS (
  SELECT *, CAST(change * CASE currency WHEN 'VND' THEN 1 WHEN 'USD' THEN 25000 WHEN 'EUR' THEN 33000 ELSE 20000 END AS DECIMAL(38,2)) AS change_vnd FROM j)
SELECT CAST(rk AS INTEGER) AS rank, txn_id, account_id, currency, txn_time, change, change_vnd FROM (
  SELECT *, row_number() OVER (ORDER BY abs(change_vnd) DESC, txn_id) AS rk FROM r) WHERE rk <= 1000
