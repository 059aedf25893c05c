-- Customer positions by type code and bucket with all subtotals (as of 2024-06-30, cut-off at midnight).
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
bt AS (SELECT NULLIF(upper(regexp_replace(business_type_code, '^\s+|\s+$', '', 'g')), '') AS code FROM business_types),
cust AS (SELECT customer_id, account_id,
                CASE WHEN NULLIF(upper(regexp_replace(business_type_code, '^\s+|\s+$', '', 'g')), '') IN (SELECT code FROM bt) THEN NULLIF(upper(regexp_replace(business_type_code, '^\s+|\s+$', '', 'g')), '') ELSE 'NONE' END AS type_code
         FROM customers),
parts AS (
  SELECT c.customer_id, c.type_code, CASE WHEN s.currency = 'VND' THEN 'VND' ELSE 'FOREIGN' END AS bucket,
         COALESCE(CAST(s.balance AS DECIMAL(38,2)) * CASE s.currency WHEN 'VND' THEN 1 WHEN 'USD' THEN 25000 WHEN 'EUR' THEN 33000 ELSE 20000 END, 0) AS v
  FROM cust c JOIN snap s ON s.account_id = c.account_id
  UNION ALL
  SELECT c.customer_id, c.type_code, CASE WHEN l.currency = 'VND' THEN 'VND' ELSE 'FOREIGN' END, l.amount_vnd
  FROM cust c JOIN live l ON l.customer_id = c.customer_id),
cell AS (
  SELECT COALESCE(type_code, 'ALL') AS type_code, COALESCE(bucket, 'ALL') AS bucket, customer_id, sum(v) AS v
  FROM parts GROUP BY GROUPING SETS ((type_code, bucket, customer_id), (type_code, customer_id),
                                     (bucket, customer_id), (customer_id)))
SELECT type_code, bucket, count(*) FILTER (WHERE v <> 0) AS customers, CAST(sum(v) AS DECIMAL(38,2)) AS amount_vnd
FROM cell GROUP BY type_code, bucket
