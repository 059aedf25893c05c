-- Postings of one account and currency sharing a business time.
WITH p AS (
  SELECT DISTINCT txn_id, account_id, NULLIF(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), '') AS currency,
         txn_time, balance
  FROM ledger WHERE txn_time IS NOT NULL)
SELECT account_id, currency, txn_time, count(*) AS postings, max(txn_id) AS winner_txn_id,
       (count(balance) < count(*) OR min(balance) <> max(balance)) AS balances_differ
FROM p GROUP BY account_id, currency, txn_time HAVING count(*) >= 2
