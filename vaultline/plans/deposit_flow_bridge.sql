-- Term and savings principal bridged from 2023-12-31 to 2024-06-30 per product
-- and bucket: opening + placed - matured = closing; renewed is the part of
-- placed opening on an earlier deposit's maturity (same customer, product, currency).
WITH v AS (
  SELECT *, CASE WHEN currency = 'VND' THEN 'VND' ELSE 'FOREIGN' END AS bucket,
         COALESCE(CAST(amount AS DECIMAL(38,2)) * CASE currency WHEN 'VND' THEN 1 WHEN 'USD' THEN 25000
                  WHEN 'EUR' THEN 33000 ELSE 20000 END, 0) AS amt
  FROM (SELECT DISTINCT product, deposit_id, customer_id,
               NULLIF(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), '') AS currency, amount, start_date, maturity_date
        FROM (SELECT 'term' AS product, * FROM term_deposits UNION ALL SELECT 'savings', * FROM savings_deposits)
        WHERE start_date IS NOT NULL AND maturity_date IS NOT NULL AND maturity_date > start_date)),
f AS (
  SELECT v.*, EXISTS (SELECT 1 FROM v o WHERE o.product = v.product AND o.customer_id = v.customer_id
                      AND o.currency IS NOT DISTINCT FROM v.currency AND o.maturity_date = v.start_date) AS renewal
  FROM v),
g AS (SELECT * FROM (VALUES ('term'), ('savings')) p(product), (VALUES ('VND'), ('FOREIGN')) b(bucket))
SELECT g.product, g.bucket,
  count(*) FILTER (WHERE start_date <= DATE '2023-12-31' AND maturity_date > DATE '2023-12-31') AS opening_deposits,
  count(*) FILTER (WHERE start_date > DATE '2023-12-31' AND start_date <= DATE '2024-06-30') AS placed_deposits,
  count(*) FILTER (WHERE maturity_date > DATE '2023-12-31' AND maturity_date <= DATE '2024-06-30') AS matured_deposits,
  count(*) FILTER (WHERE start_date <= DATE '2024-06-30' AND maturity_date > DATE '2024-06-30') AS closing_deposits,
  CAST(COALESCE(sum(amt) FILTER (WHERE start_date <= DATE '2023-12-31' AND maturity_date > DATE '2023-12-31'), 0) AS DECIMAL(38,2)) AS opening_vnd,
  CAST(COALESCE(sum(amt) FILTER (WHERE start_date > DATE '2023-12-31' AND start_date <= DATE '2024-06-30'), 0) AS DECIMAL(38,2)) AS placed_vnd,
  CAST(COALESCE(sum(amt) FILTER (WHERE start_date > DATE '2023-12-31' AND start_date <= DATE '2024-06-30' AND renewal), 0) AS DECIMAL(38,2)) AS renewed_vnd,
  CAST(COALESCE(sum(amt) FILTER (WHERE maturity_date > DATE '2023-12-31' AND maturity_date <= DATE '2024-06-30'), 0) AS DECIMAL(38,2)) AS matured_vnd,
  CAST(COALESCE(sum(amt) FILTER (WHERE start_date <= DATE '2024-06-30' AND maturity_date > DATE '2024-06-30'), 0) AS DECIMAL(38,2)) AS closing_vnd
FROM g LEFT JOIN f USING (product, bucket) GROUP BY g.product, g.bucket
