-- Section III at opening 2024-06-30 and closing 2023-12-31: per business type,
-- its customers (matched by clean code) live term principal plus demand
-- balance, each customer counted with its own account in full.
WITH post AS (
  SELECT DISTINCT txn_id, account_id,
         NULLIF(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), '') AS cur, txn_time, balance
  FROM ledger WHERE txn_time IS NOT NULL),
dates(slot, d) AS (VALUES ('o', DATE '2024-06-30'), ('c', DATE '2023-12-31')),
snap AS (
  SELECT slot, account_id, cur, balance FROM (
    SELECT dates.slot, post.*, row_number() OVER (
      PARTITION BY dates.slot, account_id, cur ORDER BY txn_time DESC, txn_id DESC) AS rn
    FROM post JOIN dates ON post.txn_time <= CAST(dates.d AS TIMESTAMP)) WHERE rn = 1),
acct AS (
  SELECT slot, account_id,
         sum(COALESCE(CAST(balance AS DECIMAL(38,2)) * CASE cur WHEN 'VND' THEN 1 WHEN 'USD' THEN 25000
             WHEN 'EUR' THEN 33000 ELSE 20000 END, 0)) AS amt
  FROM snap GROUP BY slot, account_id),
dep AS (
  SELECT 'term' AS product, * FROM (SELECT DISTINCT * FROM term_deposits)
  UNION ALL
  SELECT 'savings' AS product, * FROM (SELECT DISTINCT * FROM savings_deposits)),
live AS (
  SELECT slot, product, customer_id,
         COALESCE(CAST(amount AS DECIMAL(38,2)) * CASE NULLIF(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), '')
             WHEN 'VND' THEN 1 WHEN 'USD' THEN 25000 WHEN 'EUR' THEN 33000 ELSE 20000 END, 0) AS amt
  FROM dep JOIN dates ON start_date <= d AND maturity_date > d),
cust AS (
  SELECT customer_id, account_id,
         NULLIF(upper(regexp_replace(customer_kind, '^\s+|\s+$', '', 'g')), '') AS kind,
         NULLIF(upper(regexp_replace(business_type_code, '^\s+|\s+$', '', 'g')), '') AS code
  FROM customers),
per_cust AS (
  SELECT s.slot, c.customer_id, c.kind, c.code,
         COALESCE((SELECT sum(amt) FROM acct a WHERE a.account_id = c.account_id AND a.slot = s.slot), 0) AS demand,
         COALESCE((SELECT sum(amt) FROM live l WHERE l.customer_id = c.customer_id AND l.slot = s.slot AND l.product = 'term'), 0) AS term,
         COALESCE((SELECT sum(amt) FROM live l WHERE l.customer_id = c.customer_id AND l.slot = s.slot AND l.product = 'savings'), 0) AS savings
  FROM cust c CROSS JOIN (VALUES ('o'), ('c')) AS s(slot)),
bt AS (
  SELECT type_id, NULLIF(upper(regexp_replace(business_type_code, '^\s+|\s+$', '', 'g')), '') AS code, type_name
  FROM business_types)
SELECT bt.type_id, 'III.' || bt.type_id || ' ' || COALESCE(bt.type_name, '') AS item,
  CAST(COALESCE((SELECT sum(term + demand) FROM per_cust p WHERE p.code = bt.code AND slot = 'o'), 0) AS DECIMAL(38,2)) AS opening_amount,
  CAST(COALESCE((SELECT sum(term + demand) FROM per_cust p WHERE p.code = bt.code AND slot = 'c'), 0) AS DECIMAL(38,2)) AS closing_amount
FROM bt
