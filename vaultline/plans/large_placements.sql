-- Placements of at least 1,000,000,000 dong, with the customer's kind.
WITH v AS (
  SELECT *, CASE WHEN currency = 'VND' THEN 'VND' ELSE 'FOREIGN' END AS bucket,
         COALESCE(CAST(amount AS DECIMAL(38,2)) * CASE currency WHEN 'VND' THEN 1 WHEN 'USD' THEN 25000 WHEN 'EUR' THEN 33000 ELSE 20000 END, 0) AS amount_vnd
  FROM (SELECT DISTINCT product, deposit_id, customer_id, NULLIF(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), '') AS currency, amount, start_date, maturity_date
        FROM (SELECT 'term' AS product, * FROM term_deposits UNION ALL SELECT 'savings', * FROM savings_deposits)
        WHERE start_date IS NOT NULL AND maturity_date IS NOT NULL AND maturity_date > start_date))
SELECT product, deposit_id, v.customer_id,
       CASE WHEN NULLIF(upper(regexp_replace(c.customer_kind, '^\s+|\s+$', '', 'g')), '') IN ('CN', 'DN') THEN NULLIF(upper(regexp_replace(c.customer_kind, '^\s+|\s+$', '', 'g')), '') END AS customer_kind,
       start_date, currency, CAST(CAST(amount AS DECIMAL(38,2)) * CASE currency WHEN 'VND' THEN 1 WHEN 'USD' THEN 25000 WHEN 'EUR' THEN 33000 ELSE 20000 END AS DECIMAL(38,2)) AS amount_vnd
FROM v LEFT JOIN customers c ON c.customer_id = v.customer_id
WHERE amount IS NOT NULL
  AND CAST(amount AS DECIMAL(38,2)) * CASE currency WHEN 'VND' THEN 1 WHEN 'USD' THEN 25000 WHEN 'EUR' THEN 33000 ELSE 20000 END >= 1000000000
