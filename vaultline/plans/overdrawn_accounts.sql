-- Currency lines with a negative latest balance, and holders (as of 2024-06-30, cut-off at midnight).
WITH post AS (
  SELECT DISTINCT txn_id, account_id, NULLIF(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), '') AS currency, txn_time, balance, loaded_at
  FROM ledger WHERE txn_time IS NOT NULL),
snap AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, currency ORDER BY txn_time DESC, txn_id DESC) AS rn
    FROM post WHERE txn_time <= TIMESTAMP '2024-06-30 00:00:00') WHERE rn = 1)
SELECT account_id, currency, txn_time, balance,
       CAST(CAST(balance AS DECIMAL(38,2)) * CASE currency WHEN 'VND' THEN 1 WHEN 'USD' THEN 25000 WHEN 'EUR' THEN 33000 ELSE 20000 END AS DECIMAL(38,2)) AS amount_vnd,
       COALESCE((SELECT list_sort(list(customer_id)) FROM customers c WHERE c.account_id = snap.account_id), []) AS customer_ids
FROM snap WHERE balance < 0
