-- Amounts per product and currency with each currency's share (as of 2024-06-30, cut-off at midnight).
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
rows AS (
  SELECT 'demand' AS product, COALESCE(currency, 'UNKNOWN') AS currency, COALESCE(balance, 0) AS amount,
         COALESCE(CAST(balance AS DECIMAL(38,2)) * CASE currency WHEN 'VND' THEN 1 WHEN 'USD' THEN 25000 WHEN 'EUR' THEN 33000 ELSE 20000 END, 0) AS v FROM snap
  UNION ALL
  SELECT product, COALESCE(currency, 'UNKNOWN'), COALESCE(amount, 0), amount_vnd FROM live),
s AS (SELECT product, currency, CAST(sum(amount) AS DECIMAL(38,2)) AS amount, CAST(sum(v) AS DECIMAL(38,2)) AS amount_vnd
      FROM rows GROUP BY product, currency)
SELECT *, CASE WHEN sum(amount_vnd) OVER (PARTITION BY product) <> 0
               THEN CAST(amount_vnd AS DOUBLE) / CAST(sum(amount_vnd) OVER (PARTITION BY product) AS DOUBLE) END AS share
FROM s
