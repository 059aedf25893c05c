-- Balances of each account and currency at 2023-12-31 and 2024-06-30, and the movements between.
WITH p AS (
  SELECT DISTINCT txn_id, account_id, NULLIF(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), '') AS currency, txn_time, balance
  FROM ledger WHERE txn_time <= TIMESTAMP '2024-06-30'),
s AS (
  SELECT *, txn_time > TIMESTAMP '2023-12-31' AS inside, COALESCE(balance, 0) - COALESCE(lag(balance) OVER w, 0) AS move,
         balance IS NULL OR (lag(txn_id) OVER w IS NOT NULL AND lag(balance) OVER w IS NULL) AS unknown
  FROM p WINDOW w AS (PARTITION BY account_id, currency ORDER BY txn_time, txn_id))
SELECT account_id, currency,
       COALESCE(last(balance ORDER BY txn_time, txn_id) FILTER (NOT inside), 0) AS opening_balance,
       CAST(COALESCE(sum(move) FILTER (inside AND NOT unknown AND move > 0), 0) AS DECIMAL(38,2)) AS credits,
       CAST(COALESCE(-sum(move) FILTER (inside AND NOT unknown AND move < 0), 0) AS DECIMAL(38,2)) AS debits,
       CAST(COALESCE(sum(move) FILTER (inside AND unknown), 0) AS DECIMAL(38,2)) AS unexplained,
       COALESCE(last(balance ORDER BY txn_time, txn_id), 0) AS closing_balance,
       count(*) FILTER (inside) AS postings
FROM s GROUP BY account_id, currency
