-- Per customer: total position at 2024-06-30 and 2023-12-31 and the change.
WITH post AS (
  SELECT DISTINCT txn_id, account_id, NULLIF(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), '') AS currency, txn_time, balance, loaded_at
  FROM ledger WHERE txn_time IS NOT NULL),
dates(slot, d) AS (VALUES ('o', DATE '2024-06-30'), ('c', DATE '2023-12-31')),
snap AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT dates.slot, post.*, row_number() OVER (PARTITION BY slot, account_id, currency ORDER BY txn_time DESC, txn_id DESC) AS rn
    FROM post JOIN dates ON txn_time <= CAST(dates.d AS TIMESTAMP)) WHERE rn = 1),
dep AS (
  SELECT DISTINCT product, deposit_id, customer_id, NULLIF(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), '') AS currency, amount, start_date, maturity_date
  FROM (SELECT 'term' AS product, * FROM term_deposits UNION ALL SELECT 'savings', * FROM savings_deposits)),
live AS (
  SELECT slot, customer_id, COALESCE(CAST(amount AS DECIMAL(38,2)) * CASE currency WHEN 'VND' THEN 1 WHEN 'USD' THEN 25000 WHEN 'EUR' THEN 33000 ELSE 20000 END, 0) AS v
  FROM dep JOIN dates ON start_date <= d AND maturity_date > d),
acct AS (SELECT slot, account_id, sum(COALESCE(CAST(balance AS DECIMAL(38,2)) * CASE currency WHEN 'VND' THEN 1 WHEN 'USD' THEN 25000 WHEN 'EUR' THEN 33000 ELSE 20000 END, 0)) AS v FROM snap GROUP BY ALL),
t AS (
  SELECT c.customer_id, s.slot,
         COALESCE((SELECT v FROM acct WHERE acct.account_id = c.account_id AND acct.slot = s.slot), 0)
         + COALESCE((SELECT sum(v) FROM live WHERE live.customer_id = c.customer_id AND live.slot = s.slot), 0) AS v
  FROM customers c, (VALUES ('o'), ('c')) s(slot))
SELECT customer_id, CAST(max(v) FILTER (WHERE slot = 'o') AS DECIMAL(38,2)) AS opening_vnd,
       CAST(max(v) FILTER (WHERE slot = 'c') AS DECIMAL(38,2)) AS closing_vnd,
       CAST(max(v) FILTER (WHERE slot = 'c') - max(v) FILTER (WHERE slot = 'o') AS DECIMAL(38,2)) AS change_vnd
FROM t GROUP BY customer_id
