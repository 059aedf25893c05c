-- Customers by month of first placement, and how many hold a deposit at each later month end up to December 2024.
WITH v AS (
  SELECT customer_id, start_date, maturity_date,
         COALESCE(CAST(amount AS DECIMAL(38,2)) * CASE currency WHEN 'VND' THEN 1 WHEN 'USD' THEN 25000 WHEN 'EUR' THEN 33000 ELSE 20000 END, 0) AS amount_vnd
  FROM (SELECT DISTINCT product, deposit_id, customer_id, COALESCE(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), '') AS currency, amount, start_date, maturity_date
        FROM (SELECT 'term' AS product, * FROM term_deposits UNION ALL SELECT 'savings', * FROM savings_deposits)
        WHERE maturity_date > start_date AND customer_id IS NOT NULL)),
c AS (SELECT customer_id, CAST(date_trunc('month', min(start_date)) AS DATE) AS cohort FROM v GROUP BY customer_id),
cells AS (
  SELECT cohort, count(*) AS customers, unnest(range(0, date_diff('month', cohort, DATE '2024-12-01') + 1)) AS months_after
  FROM c WHERE cohort <= DATE '2024-12-01' GROUP BY cohort),
ends AS (SELECT *, last_day(cohort + to_months(CAST(months_after AS INTEGER))) AS e FROM cells),
held AS (
  SELECT ends.cohort, months_after, count(DISTINCT v.customer_id) AS active, sum(amount_vnd) AS amount_vnd
  FROM ends JOIN c ON c.cohort = ends.cohort JOIN v ON v.customer_id = c.customer_id AND v.start_date <= e AND v.maturity_date > e
  GROUP BY ALL)
SELECT cohort, CAST(months_after AS INTEGER) AS months_after, customers, COALESCE(active, 0) AS active,
       CAST(COALESCE(amount_vnd, 0) AS DECIMAL(38,2)) AS amount_vnd, COALESCE(active, 0) / customers AS retention
FROM ends LEFT JOIN held USING (cohort, months_after)
