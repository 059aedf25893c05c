-- Customers with a positive total at one month end of 2022-12..2024-11 and no
-- position (zero total, no live deposit) at the next, with what they held.
WITH post AS (
  SELECT DISTINCT txn_id, account_id, NULLIF(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), '') AS currency, txn_time, balance, loaded_at
  FROM ledger WHERE txn_time IS NOT NULL),
g AS (SELECT CAST(last_day(m) AS DATE) AS d FROM generate_series(DATE '2022-12-01', DATE '2024-12-01', INTERVAL 1 MONTH) t(m)),
snap AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT g.d, p.*, row_number() OVER (PARTITION BY g.d, account_id, currency ORDER BY txn_time DESC, txn_id DESC) AS rn
    FROM post p JOIN (SELECT CAST(last_day(m) AS DATE) AS d FROM generate_series(DATE '2022-12-01', DATE '2024-12-01', INTERVAL 1 MONTH) t(m)) g ON p.txn_time <= CAST(g.d AS TIMESTAMP)) WHERE rn = 1),
acct AS (SELECT d, account_id, sum(COALESCE(CAST(balance AS DECIMAL(38,2)) * CASE currency WHEN 'VND' THEN 1 WHEN 'USD' THEN 25000 WHEN 'EUR' THEN 33000 ELSE 20000 END, 0)) AS v FROM snap GROUP BY ALL),
dep AS (
  SELECT DISTINCT product, deposit_id, customer_id, NULLIF(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), '') AS currency, amount, start_date, maturity_date
  FROM (SELECT 'term' AS product, * FROM term_deposits UNION ALL SELECT 'savings', * FROM savings_deposits)),
live AS (
  SELECT g.d, product, customer_id, COALESCE(CAST(amount AS DECIMAL(38,2)) * CASE currency WHEN 'VND' THEN 1 WHEN 'USD' THEN 25000 WHEN 'EUR' THEN 33000 ELSE 20000 END, 0) AS v
  FROM dep JOIN g ON start_date <= g.d AND maturity_date > g.d),
pos AS (
  SELECT g.d, c.customer_id,
         COALESCE((SELECT v FROM acct a WHERE a.d = g.d AND a.account_id = c.account_id), 0) AS demand,
         COALESCE((SELECT sum(v) FROM live l WHERE l.d = g.d AND l.customer_id = c.customer_id AND product = 'term'), 0) AS term,
         COALESCE((SELECT sum(v) FROM live l WHERE l.d = g.d AND l.customer_id = c.customer_id AND product = 'savings'), 0) AS savings,
         (SELECT count(*) FROM live l WHERE l.d = g.d AND l.customer_id = c.customer_id) AS n
  FROM g, customers c),
m AS (SELECT d, customer_id, demand, term, savings, n, demand + term + savings AS total FROM pos)
SELECT CAST(last_day(a.d + INTERVAL 1 MONTH) AS DATE) AS month_end, a.customer_id,
       (SELECT CASE WHEN upper(regexp_replace(customer_kind, '^\s+|\s+$', '', 'g')) IN ('CN', 'DN')
                    THEN upper(regexp_replace(customer_kind, '^\s+|\s+$', '', 'g')) END
        FROM customers c WHERE c.customer_id = a.customer_id) AS customer_kind,
       CAST(a.total AS DECIMAL(38,2)) AS previous_total_vnd,
       list_filter(['demand', 'term', 'savings'], lambda x, i: [a.demand, a.term, a.savings][i] <> 0) AS products_left
FROM m a
WHERE a.total > 0 AND a.d < DATE '2024-12-31'
  AND NOT EXISTS (SELECT 1 FROM m b WHERE b.customer_id = a.customer_id
                  AND b.d = CAST(last_day(a.d + INTERVAL 1 MONTH) AS DATE) AND (b.total <> 0 OR b.n > 0))
