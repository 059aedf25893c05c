-- Product totals (sections I + II) against customer totals (III + IV) at
-- 2024-06-30, with the unowned part and the difference.
WITH post AS (
  SELECT DISTINCT txn_id, account_id, NULLIF(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), '') AS currency, txn_time, balance FROM ledger WHERE txn_time IS NOT NULL),
snap AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id, currency ORDER BY txn_time DESC, txn_id DESC) AS rn
                 FROM post WHERE txn_time <= TIMESTAMP '2024-06-30 00:00:00') WHERE rn = 1),
acct AS (SELECT account_id, sum(COALESCE(CAST(balance AS DECIMAL(38,2)) * CASE currency WHEN 'VND' THEN 1 WHEN 'USD' THEN 25000 WHEN 'EUR' THEN 33000 ELSE 20000 END, 0)) AS v FROM snap GROUP BY account_id),
dep AS (
  SELECT DISTINCT product, deposit_id, customer_id, NULLIF(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), '') AS currency, amount, start_date, maturity_date
  FROM (SELECT 'term' AS product, * FROM term_deposits UNION ALL SELECT 'savings', * FROM savings_deposits)),
live AS (SELECT product, customer_id, COALESCE(CAST(amount AS DECIMAL(38,2)) * CASE currency WHEN 'VND' THEN 1 WHEN 'USD' THEN 25000 WHEN 'EUR' THEN 33000 ELSE 20000 END, 0) AS v FROM dep
         WHERE start_date <= DATE '2024-06-30' AND maturity_date > DATE '2024-06-30'),
bt AS (SELECT NULLIF(upper(regexp_replace(business_type_code, '^\s+|\s+$', '', 'g')), '') AS code FROM business_types),
cust AS (SELECT customer_id, account_id, NULLIF(upper(regexp_replace(customer_kind, '^\s+|\s+$', '', 'g')), '') AS kind, NULLIF(upper(regexp_replace(business_type_code, '^\s+|\s+$', '', 'g')), '') AS code FROM customers),
parts AS (
  SELECT (SELECT COALESCE(sum(v), 0) FROM acct) + (SELECT COALESCE(sum(v), 0) FROM live) AS products,
         (SELECT COALESCE(sum(a.v), 0) FROM cust c JOIN acct a ON a.account_id = c.account_id WHERE c.code IN (SELECT code FROM bt))
       + (SELECT COALESCE(sum(l.v), 0) FROM cust c JOIN live l ON l.customer_id = c.customer_id
          WHERE c.code IN (SELECT code FROM bt) AND l.product = 'term')
       + (SELECT COALESCE(sum(a.v), 0) FROM cust c JOIN acct a ON a.account_id = c.account_id WHERE c.kind = 'CN')
       + (SELECT COALESCE(sum(l.v), 0) FROM cust c JOIN live l ON l.customer_id = c.customer_id
          WHERE c.kind = 'CN' AND l.product = 'savings') AS customers_total,
         (SELECT COALESCE(sum(v), 0) FROM acct WHERE account_id NOT IN (SELECT account_id FROM customers WHERE account_id IS NOT NULL))
       + (SELECT COALESCE(sum(v), 0) FROM live WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customers)) AS unowned)
SELECT CAST(products AS DECIMAL(38,2)) AS products_vnd, CAST(customers_total AS DECIMAL(38,2)) AS customers_vnd,
       CAST(unowned AS DECIMAL(38,2)) AS unowned_vnd, CAST(products - customers_total AS DECIMAL(38,2)) AS difference_vnd
FROM parts
