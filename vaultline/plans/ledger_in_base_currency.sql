-- Every clean posting with bucket, rate and balance in dong.
WITH post AS (
  SELECT DISTINCT txn_id, account_id, NULLIF(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), '') AS currency, txn_time, balance, loaded_at
  FROM ledger WHERE txn_time IS NOT NULL)
SELECT txn_id, account_id, currency, txn_time, CASE WHEN currency = 'VND' THEN 'VND' ELSE 'FOREIGN' END AS bucket,
       CASE currency WHEN 'VND' THEN 1 WHEN 'USD' THEN 25000 WHEN 'EUR' THEN 33000 ELSE 20000 END AS rate, CAST(CAST(balance AS DECIMAL(38,2)) * CASE currency WHEN 'VND' THEN 1 WHEN 'USD' THEN 25000 WHEN 'EUR' THEN 33000 ELSE 20000 END AS DECIMAL(38,2)) AS balance_vnd
FROM post
