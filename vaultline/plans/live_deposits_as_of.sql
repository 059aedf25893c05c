-- Term and savings deposits live at the date (as of 2024-06-30, cut-off at midnight).
WITH dep AS (
  SELECT DISTINCT product, deposit_id, customer_id, NULLIF(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), '') AS currency, amount, start_date, maturity_date
  FROM (SELECT 'term' AS product, * FROM term_deposits UNION ALL SELECT 'savings', * FROM savings_deposits)),
live AS (
  SELECT *, COALESCE(CAST(amount AS DECIMAL(38,2)) * CASE currency WHEN 'VND' THEN 1 WHEN 'USD' THEN 25000 WHEN 'EUR' THEN 33000 ELSE 20000 END, 0) AS amount_vnd
  FROM dep WHERE start_date <= DATE '2024-06-30' AND maturity_date > DATE '2024-06-30')
SELECT product, deposit_id, customer_id, currency, amount, CAST(amount_vnd AS DECIMAL(38,2)) AS amount_vnd,
       start_date, maturity_date, CAST(maturity_date - DATE '2024-06-30' AS INTEGER) AS days_to_maturity
FROM live
