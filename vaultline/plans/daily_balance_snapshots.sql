-- End-of-day balance of every line for each day of June 2024.
WITH post AS (
  SELECT DISTINCT txn_id, account_id, NULLIF(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), '') AS currency, txn_time, balance, loaded_at
  FROM ledger WHERE txn_time IS NOT NULL),
snap AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT g.d, p.*, row_number() OVER (PARTITION BY g.d, account_id, currency ORDER BY txn_time DESC, txn_id DESC) AS rn
    FROM post p JOIN (SELECT CAST(d AS DATE) AS d FROM generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY) t(d)) g ON p.txn_time < CAST(g.d + INTERVAL 1 DAY AS TIMESTAMP)) WHERE rn = 1)
SELECT d AS day, account_id, currency, balance, CAST(COALESCE(CAST(balance AS DECIMAL(38,2)) * CASE currency WHEN 'VND' THEN 1 WHEN 'USD' THEN 25000 WHEN 'EUR' THEN 33000 ELSE 20000 END, 0) AS DECIMAL(38,2)) AS amount_vnd FROM snap
