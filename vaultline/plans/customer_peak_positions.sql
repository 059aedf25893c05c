-- Each customer's highest position on any day of 2023 and 2024, from the positions of all days.
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 DAY) AS t(d)),
post AS (
  SELECT *, NULLIF(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), '') AS cur FROM ledger WHERE txn_time IS NOT NULL),
span AS (
  SELECT account_id, txn_time, lead(txn_time) OVER (PARTITION BY account_id, cur ORDER BY txn_time, txn_id) AS until,
         COALESCE(CAST(balance AS DECIMAL(38,2)) * CASE cur WHEN 'VND' THEN 1 WHEN 'USD' THEN 25000 WHEN 'EUR' THEN 33000 ELSE 20000 END, 0) AS vnd
  FROM (SELECT DISTINCT * FROM post)),
demand AS (
  SELECT account_id, day, sum(vnd) AS vnd FROM span JOIN days
    ON txn_time <= CAST(day AS TIMESTAMP) AND (until IS NULL OR until > CAST(day AS TIMESTAMP)) GROUP BY ALL),
deposit AS (
  SELECT customer_id, product, day,
         sum(COALESCE(CAST(amount AS DECIMAL(38,2)) * CASE NULLIF(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), '')
             WHEN 'VND' THEN 1 WHEN 'USD' THEN 25000 WHEN 'EUR' THEN 33000 ELSE 20000 END, 0)) AS vnd
  FROM (SELECT DISTINCT 'term' AS product, * FROM term_deposits UNION ALL SELECT DISTINCT 'savings', * FROM savings_deposits)
  JOIN days ON start_date <= day AND maturity_date > day GROUP BY ALL),
position AS (
  SELECT c.customer_id, day, COALESCE(a.vnd, 0) AS demand, COALESCE(t.vnd, 0) AS term, COALESCE(s.vnd, 0) AS savings
  FROM customers c CROSS JOIN days LEFT JOIN demand a USING (account_id, day)
  LEFT JOIN (SELECT * FROM deposit WHERE product = 'term') t USING (customer_id, day)
  LEFT JOIN (SELECT * FROM deposit WHERE product = 'savings') s USING (customer_id, day)),
best AS (SELECT customer_id, max(demand + term + savings) AS peak FROM position GROUP BY customer_id)
SELECT customer_id, CAST(peak AS DECIMAL(38,2)) AS peak_vnd, min(day) AS peak_day, CAST(count(*) AS INTEGER) AS peak_days,
       arg_min(demand, day) AS demand_vnd, arg_min(term, day) AS term_vnd, arg_min(savings, day) AS savings_vnd
FROM position JOIN best USING (customer_id) WHERE demand + term + savings = peak GROUP BY customer_id, peak
