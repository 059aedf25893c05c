-- Average end-of-day balance per line and month of 2024 (NULL and days before the first posting as 0).
WITH post AS (
  SELECT DISTINCT txn_id, account_id, NULLIF(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), '') AS currency, txn_time, balance, loaded_at
  FROM ledger WHERE txn_time IS NOT NULL),
snap AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT g.d, p.*, row_number() OVER (PARTITION BY g.d, account_id, currency ORDER BY txn_time DESC, txn_id DESC) AS rn
    FROM post p JOIN (SELECT CAST(d AS DATE) AS d FROM generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY) t(d)) g ON p.txn_time < CAST(g.d + INTERVAL 1 DAY AS TIMESTAMP)) WHERE rn = 1)
SELECT account_id, currency, date_trunc('month', d)::DATE AS month,
       CAST(day(last_day(d)) AS INTEGER) AS days,
       CAST(sum(COALESCE(balance, 0)) AS DOUBLE) / day(last_day(min(d))) AS avg_balance
FROM snap GROUP BY account_id, currency, date_trunc('month', d), day(last_day(d))
