-- Section II at opening 2024-06-30 and closing 2023-12-31: distinct term and
-- savings deposits live at d (start <= d < maturity), converted per bucket.
WITH dep AS (
  SELECT 'term' AS product, * FROM (SELECT DISTINCT * FROM term_deposits)
  UNION ALL
  SELECT 'savings' AS product, * FROM (SELECT DISTINCT * FROM savings_deposits)),
dates(slot, d) AS (VALUES ('o', DATE '2024-06-30'), ('c', DATE '2023-12-31')),
conv AS (
  SELECT slot, NULLIF(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), '') AS cur, amount
  FROM dep JOIN dates ON start_date <= d AND maturity_date > d),
amt AS (
  SELECT slot, CASE WHEN cur = 'VND' THEN 'VND' ELSE 'FOREIGN' END AS bucket,
         COALESCE(CAST(amount AS DECIMAL(38,2)) * CASE cur WHEN 'VND' THEN 1 WHEN 'USD' THEN 25000
                  WHEN 'EUR' THEN 33000 ELSE 20000 END, 0) AS amt
  FROM conv)
SELECT b.bucket,
  CAST(COALESCE((SELECT sum(amt) FROM amt WHERE amt.bucket = b.bucket AND slot = 'o'), 0) AS DECIMAL(38,2)) AS opening_amount,
  CAST(COALESCE((SELECT sum(amt) FROM amt WHERE amt.bucket = b.bucket AND slot = 'c'), 0) AS DECIMAL(38,2)) AS closing_amount
FROM (VALUES ('VND'), ('FOREIGN')) AS b(bucket)
