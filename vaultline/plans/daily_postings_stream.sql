-- Daily distinct postings and accounts per bucket over the whole ledger.
WITH p AS (
  SELECT DISTINCT txn_id, account_id, NULLIF(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), '') AS currency, txn_time
  FROM ledger WHERE txn_time IS NOT NULL)
SELECT CAST(txn_time AS DATE) AS txn_date, CASE WHEN currency = 'VND' THEN 'VND' ELSE 'FOREIGN' END AS bucket,
       count(*) AS postings, count(DISTINCT account_id) AS accounts
FROM p GROUP BY ALL
