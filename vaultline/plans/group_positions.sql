-- Position at 2024-06-30 per related-customer group, each shared account once.
WITH post AS (
  SELECT DISTINCT txn_id, account_id, NULLIF(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), '') AS currency, txn_time, balance FROM ledger WHERE txn_time IS NOT NULL),
snap AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_id, currency ORDER BY txn_time DESC, txn_id DESC) AS rn
                 FROM post WHERE txn_time <= TIMESTAMP '2024-06-30 00:00:00') WHERE rn = 1),
acct AS (SELECT account_id, sum(COALESCE(CAST(balance AS DECIMAL(38,2)) * CASE currency WHEN 'VND' THEN 1 WHEN 'USD' THEN 25000 WHEN 'EUR' THEN 33000 ELSE 20000 END, 0)) AS v FROM snap GROUP BY account_id),
dep AS (
  SELECT DISTINCT product, deposit_id, customer_id, NULLIF(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), '') AS currency, amount, start_date, maturity_date
  FROM (SELECT 'term' AS product, * FROM term_deposits UNION ALL SELECT 'savings', * FROM savings_deposits)),
live AS (SELECT customer_id, COALESCE(CAST(amount AS DECIMAL(38,2)) * CASE currency WHEN 'VND' THEN 1 WHEN 'USD' THEN 25000 WHEN 'EUR' THEN 33000 ELSE 20000 END, 0) AS v FROM dep
         WHERE start_date <= DATE '2024-06-30' AND maturity_date > DATE '2024-06-30'),
g AS (
  SELECT c.customer_id, c.account_id,
         COALESCE((SELECT min(customer_id) FROM customers x WHERE x.account_id = c.account_id), c.customer_id) AS group_id
  FROM customers c)
SELECT group_id, count(*) AS members,
       CAST(COALESCE((SELECT sum(v) FROM acct WHERE acct.account_id IN (SELECT account_id FROM g g2 WHERE g2.group_id = g.group_id)), 0) AS DECIMAL(38,2)) AS demand_vnd,
       CAST(COALESCE((SELECT sum(v) FROM live WHERE live.customer_id IN (SELECT customer_id FROM g g2 WHERE g2.group_id = g.group_id)), 0) AS DECIMAL(38,2)) AS deposits_vnd,
       CAST(COALESCE((SELECT sum(v) FROM acct WHERE acct.account_id IN (SELECT account_id FROM g g2 WHERE g2.group_id = g.group_id)), 0)
          + COALESCE((SELECT sum(v) FROM live WHERE live.customer_id IN (SELECT customer_id FROM g g2 WHERE g2.group_id = g.group_id)), 0) AS DECIMAL(38,2)) AS total_vnd
FROM g GROUP BY group_id
