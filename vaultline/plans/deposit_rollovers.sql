-- Renewals: a new deposit of the same customer, product and currency opening on the old one's maturity.
WITH v AS (
  SELECT *, CASE WHEN currency = 'VND' THEN 'VND' ELSE 'FOREIGN' END AS bucket,
         COALESCE(CAST(amount AS DECIMAL(38,2)) * CASE currency WHEN 'VND' THEN 1 WHEN 'USD' THEN 25000 WHEN 'EUR' THEN 33000 ELSE 20000 END, 0) AS amount_vnd
  FROM (SELECT DISTINCT product, deposit_id, customer_id, NULLIF(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), '') AS currency, amount, start_date, maturity_date
        FROM (SELECT 'term' AS product, * FROM term_deposits UNION ALL SELECT 'savings', * FROM savings_deposits)
        WHERE start_date IS NOT NULL AND maturity_date IS NOT NULL AND maturity_date > start_date))
SELECT o.product, o.deposit_id AS old_deposit_id, n.deposit_id AS new_deposit_id, o.customer_id, o.currency,
       o.maturity_date AS rollover_date, n.amount - o.amount AS amount_change
FROM v o JOIN v n ON o.product = n.product AND o.customer_id = n.customer_id
  AND o.currency IS NOT DISTINCT FROM n.currency AND n.start_date = o.maturity_date AND o.deposit_id <> n.deposit_id
