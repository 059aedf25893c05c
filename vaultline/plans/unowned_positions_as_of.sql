-- Demand balances and live deposits no customer owns (as of 2024-06-30, cut-off at midnight).
WITH post AS (
  SELECT DISTINCT txn_id, account_id, NULLIF(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), '') AS currency, txn_time, balance, loaded_at
  FROM ledger WHERE txn_time IS NOT NULL),
snap AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, currency ORDER BY txn_time DESC, txn_id DESC) AS rn
    FROM post WHERE txn_time <= TIMESTAMP '2024-06-30 00:00:00') WHERE rn = 1),
dep AS (
  SELECT DISTINCT product, deposit_id, customer_id, NULLIF(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), '') AS currency, amount, start_date, maturity_date
  FROM (SELECT 'term' AS product, * FROM term_deposits UNION ALL SELECT 'savings', * FROM savings_deposits)),
live AS (
  SELECT *, COALESCE(CAST(amount AS DECIMAL(38,2)) * CASE currency WHEN 'VND' THEN 1 WHEN 'USD' THEN 25000 WHEN 'EUR' THEN 33000 ELSE 20000 END, 0) AS amount_vnd
  FROM dep WHERE start_date <= DATE '2024-06-30' AND maturity_date > DATE '2024-06-30'),
acct AS (
  SELECT account_id, sum(COALESCE(CAST(balance AS DECIMAL(38,2)) * CASE currency WHEN 'VND' THEN 1 WHEN 'USD' THEN 25000 WHEN 'EUR' THEN 33000 ELSE 20000 END, 0)) AS amt FROM snap
  WHERE account_id NOT IN (SELECT account_id FROM customers WHERE account_id IS NOT NULL) GROUP BY account_id),
orphan AS (SELECT * FROM live WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customers))
SELECT 'demand' AS product, count(*) AS items, CAST(COALESCE(sum(amt), 0) AS DECIMAL(38,2)) AS amount_vnd FROM acct
UNION ALL SELECT 'term', count(*), CAST(COALESCE(sum(amount_vnd), 0) AS DECIMAL(38,2)) FROM orphan WHERE product = 'term'
UNION ALL SELECT 'savings', count(*), CAST(COALESCE(sum(amount_vnd), 0) AS DECIMAL(38,2)) FROM orphan WHERE product = 'savings'
