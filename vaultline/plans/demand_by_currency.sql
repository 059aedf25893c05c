-- Section I at opening 2024-06-30 and closing 2023-12-31: latest balance per
-- (account, clean currency) at d 00:00:00, ties by txn_id, converted and
-- summed per bucket. Brute force: every posting ranked per date.
WITH post AS (
  SELECT DISTINCT txn_id, account_id,
         NULLIF(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), '') AS cur, txn_time, balance
  FROM ledger WHERE txn_time IS NOT NULL),
dates(slot, d) AS (VALUES ('o', DATE '2024-06-30'), ('c', DATE '2023-12-31')),
snap AS (
  SELECT slot, account_id, cur, balance FROM (
    SELECT dates.slot, post.*, row_number() OVER (
      PARTITION BY dates.slot, account_id, cur ORDER BY txn_time DESC, txn_id DESC) AS rn
    FROM post JOIN dates ON post.txn_time <= CAST(dates.d AS TIMESTAMP)) WHERE rn = 1),
conv AS (
  SELECT slot, CASE WHEN cur = 'VND' THEN 'VND' ELSE 'FOREIGN' END AS bucket,
         COALESCE(CAST(balance AS DECIMAL(38,2)) * CASE cur WHEN 'VND' THEN 1 WHEN 'USD' THEN 25000
                  WHEN 'EUR' THEN 33000 ELSE 20000 END, 0) AS amt
  FROM snap)
SELECT b.bucket,
  CAST(COALESCE((SELECT sum(amt) FROM conv WHERE conv.bucket = b.bucket AND slot = 'o'), 0) AS DECIMAL(38,2)) AS opening_amount,
  CAST(COALESCE((SELECT sum(amt) FROM conv WHERE conv.bucket = b.bucket AND slot = 'c'), 0) AS DECIMAL(38,2)) AS closing_amount
FROM (VALUES ('VND'), ('FOREIGN')) AS b(bucket)
