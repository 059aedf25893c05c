-- Deposits by term in months (days / 30.4375 rounded half away from zero).
WITH v AS (
  SELECT *, CASE WHEN currency = 'VND' THEN 'VND' ELSE 'FOREIGN' END AS bucket,
         COALESCE(CAST(amount AS DECIMAL(38,2)) * CASE currency WHEN 'VND' THEN 1 WHEN 'USD' THEN 25000 WHEN 'EUR' THEN 33000 ELSE 20000 END, 0) AS amount_vnd
  FROM (SELECT DISTINCT product, deposit_id, customer_id, NULLIF(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), '') AS currency, amount, start_date, maturity_date
        FROM (SELECT 'term' AS product, * FROM term_deposits UNION ALL SELECT 'savings', * FROM savings_deposits)
        WHERE start_date IS NOT NULL AND maturity_date IS NOT NULL AND maturity_date > start_date))
SELECT product, CAST(round(CAST(maturity_date - start_date AS DECIMAL(12,4)) / 30.4375, 0) AS INTEGER) AS term_months,
       count(*) AS deposits, CAST(sum(amount_vnd) AS DECIMAL(38,2)) AS amount_vnd,
       CAST(sum(amount_vnd) AS DOUBLE) / count(*) AS avg_amount_vnd
FROM v GROUP BY ALL
