-- Daily demand totals per bucket over 2024 (end-of-day balances).
WITH post AS (
  SELECT DISTINCT txn_id, account_id, NULLIF(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), '') AS currency, txn_time, balance, loaded_at
  FROM ledger WHERE txn_time IS NOT NULL),
t_snap AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT g.d, p.*, row_number() OVER (PARTITION BY g.d, account_id, currency ORDER BY txn_time DESC, txn_id DESC) AS rn
    FROM post p JOIN (SELECT CAST(d AS DATE) AS d FROM generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY) t(d)) g ON p.txn_time < CAST(g.d + INTERVAL 1 DAY AS TIMESTAMP)) WHERE rn = 1),
t AS (
  SELECT g.d, b.bucket,
         CAST(COALESCE((SELECT sum(COALESCE(CAST(balance AS DECIMAL(38,2)) * CASE currency WHEN 'VND' THEN 1 WHEN 'USD' THEN 25000 WHEN 'EUR' THEN 33000 ELSE 20000 END, 0)) FROM t_snap s WHERE s.d = g.d
              AND (CASE WHEN s.currency = 'VND' THEN 'VND' ELSE 'FOREIGN' END) = b.bucket), 0) AS DECIMAL(38,2)) AS amount_vnd,
         (SELECT count(*) FROM t_snap s WHERE s.d = g.d
              AND (CASE WHEN s.currency = 'VND' THEN 'VND' ELSE 'FOREIGN' END) = b.bucket) AS accounts
  FROM (SELECT CAST(d AS DATE) AS d FROM generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY) t(d)) g, (VALUES ('VND'), ('FOREIGN')) b(bucket))
SELECT d AS day, bucket, amount_vnd, accounts FROM t
