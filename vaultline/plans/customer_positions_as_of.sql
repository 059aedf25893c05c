-- Every customer's demand, term and savings position in dong (as of 2024-06-30, cut-off at midnight).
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
  SELECT account_id, sum(COALESCE(CAST(balance AS DECIMAL(38,2)) * CASE currency WHEN 'VND' THEN 1 WHEN 'USD' THEN 25000 WHEN 'EUR' THEN 33000 ELSE 20000 END, 0)) AS amt FROM snap GROUP BY account_id),
pos AS (
  SELECT c.customer_id,
         CASE WHEN NULLIF(upper(regexp_replace(c.customer_kind, '^\s+|\s+$', '', 'g')), '') IN ('CN', 'DN') THEN NULLIF(upper(regexp_replace(c.customer_kind, '^\s+|\s+$', '', 'g')), '') END AS customer_kind,
         CAST(COALESCE((SELECT amt FROM acct WHERE acct.account_id = c.account_id), 0) AS DECIMAL(38,2)) AS demand_vnd,
         CAST(COALESCE((SELECT sum(amount_vnd) FROM live WHERE live.customer_id = c.customer_id AND product = 'term'), 0) AS DECIMAL(38,2)) AS term_vnd,
         CAST(COALESCE((SELECT sum(amount_vnd) FROM live WHERE live.customer_id = c.customer_id AND product = 'savings'), 0) AS DECIMAL(38,2)) AS savings_vnd
  FROM customers c)
SELECT *, CAST(demand_vnd + term_vnd + savings_vnd AS DECIMAL(38,2)) AS total_vnd FROM pos
