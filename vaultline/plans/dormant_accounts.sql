-- Accounts with money and no posting in the 180 days before the date (as of 2024-06-30, cut-off at midnight).
WITH post AS (
  SELECT DISTINCT txn_id, account_id, NULLIF(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), '') AS currency, txn_time, balance, loaded_at
  FROM ledger WHERE txn_time IS NOT NULL),
snap AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, currency ORDER BY txn_time DESC, txn_id DESC) AS rn
    FROM post WHERE txn_time <= TIMESTAMP '2024-06-30 00:00:00') WHERE rn = 1),
a AS (
  SELECT account_id, max(txn_time) AS last_time,
         CAST(sum(COALESCE(CAST(balance AS DECIMAL(38,2)) * CASE currency WHEN 'VND' THEN 1 WHEN 'USD' THEN 25000 WHEN 'EUR' THEN 33000 ELSE 20000 END, 0)) AS DECIMAL(38,2)) AS balance_vnd
  FROM snap GROUP BY account_id)
SELECT account_id, last_time, balance_vnd,
       (SELECT count(*) FROM customers c WHERE c.account_id = a.account_id) AS holders
FROM a WHERE balance_vnd > 0 AND last_time < TIMESTAMP '2024-06-30 00:00:00' - INTERVAL 180 DAY
