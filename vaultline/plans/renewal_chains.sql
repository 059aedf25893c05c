-- Unbroken renewals of each deposit: chains are followed from their first deposit on.
WITH RECURSIVE v AS (
  SELECT *, NULLIF(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), '') AS cur
  FROM (SELECT DISTINCT 'term' AS product, * FROM term_deposits UNION ALL SELECT DISTINCT 'savings', * FROM savings_deposits)
  WHERE maturity_date > start_date),
chain AS (
  SELECT product, deposit_id, customer_id, cur, maturity_date, 0 AS renewals, start_date AS first_start FROM v
  UNION
  SELECT n.product, n.deposit_id, n.customer_id, n.cur, n.maturity_date, renewals + 1, first_start
  FROM chain c JOIN v n ON n.product = c.product AND n.customer_id = c.customer_id
    AND n.cur IS NOT DISTINCT FROM c.cur AND n.start_date = c.maturity_date)
SELECT c.product, c.deposit_id, c.customer_id, max(renewals) AS renewals, min(first_start) AS first_start,
       CAST(c.maturity_date - min(first_start) AS INTEGER) AS held_days,
       EXISTS (SELECT 1 FROM v n WHERE n.product = c.product AND n.customer_id = c.customer_id
               AND n.cur IS NOT DISTINCT FROM c.cur AND n.start_date = c.maturity_date) AS renewed
FROM chain c GROUP BY c.product, c.deposit_id, c.customer_id, c.cur, c.maturity_date
