-- Daily live deposits and principal per product and bucket over 2024.
WITH v AS (
  SELECT DISTINCT product, deposit_id, NULLIF(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), '') AS currency, amount, start_date, maturity_date
  FROM (SELECT 'term' AS product, * FROM term_deposits UNION ALL SELECT 'savings', * FROM savings_deposits)),
g AS (SELECT CAST(d AS DATE) AS d FROM generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY) t(d)),
c AS (SELECT * FROM g, (VALUES ('term'), ('savings')) p(product), (VALUES ('VND'), ('FOREIGN')) b(bucket)),
live AS (
  SELECT g.d, v.product, CASE WHEN currency = 'VND' THEN 'VND' ELSE 'FOREIGN' END AS bucket, v.deposit_id,
         COALESCE(CAST(amount AS DECIMAL(38,2)) * CASE currency WHEN 'VND' THEN 1 WHEN 'USD' THEN 25000 WHEN 'EUR' THEN 33000 ELSE 20000 END, 0) AS amt
  FROM v JOIN g ON v.start_date <= g.d AND v.maturity_date > g.d)
SELECT c.d AS day, c.product, c.bucket, count(DISTINCT live.deposit_id) AS deposits,
       CAST(COALESCE(sum(live.amt), 0) AS DECIMAL(38,2)) AS amount_vnd
FROM c LEFT JOIN live USING (d, product, bucket) GROUP BY ALL
