-- Live principal at 2024-06-30 by product, bucket and band of days to maturity.
WITH v AS (
  SELECT *, CASE WHEN currency = 'VND' THEN 'VND' ELSE 'FOREIGN' END AS bucket,
         COALESCE(CAST(amount AS DECIMAL(38,2)) * CASE currency WHEN 'VND' THEN 1 WHEN 'USD' THEN 25000 WHEN 'EUR' THEN 33000 ELSE 20000 END, 0) AS amount_vnd
  FROM (SELECT DISTINCT product, deposit_id, customer_id, NULLIF(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), '') AS currency, amount, start_date, maturity_date
        FROM (SELECT 'term' AS product, * FROM term_deposits UNION ALL SELECT 'savings', * FROM savings_deposits)
        WHERE start_date IS NOT NULL AND maturity_date IS NOT NULL AND maturity_date > start_date)),
live AS (SELECT *, maturity_date - DATE '2024-06-30' AS days FROM v
         WHERE start_date <= DATE '2024-06-30' AND maturity_date > DATE '2024-06-30'),
b AS (SELECT *, CASE WHEN days <= 30 THEN '1-30' WHEN days <= 90 THEN '31-90' WHEN days <= 180 THEN '91-180'
                     WHEN days <= 365 THEN '181-365' ELSE '366+' END AS band_label FROM live),
g AS (SELECT * FROM (VALUES ('term'), ('savings')) p(product), (VALUES ('VND'), ('FOREIGN')) q(bucket),
      (VALUES ('1-30'), ('31-90'), ('91-180'), ('181-365'), ('366+')) r(band_label))
SELECT g.product, g.bucket, g.band_label, count(b.deposit_id) AS deposits,
       CAST(COALESCE(sum(b.amount_vnd), 0) AS DECIMAL(38,2)) AS amount_vnd
FROM g LEFT JOIN b USING (product, bucket, band_label) GROUP BY ALL
