-- Month-end snapshots of 2023 and 2024 with the batches (dates of arrival) after the month end that changed them.
WITH ends AS (SELECT CAST(d + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS e FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) AS t(d)),
post AS (
  SELECT DISTINCT txn_id, account_id, txn_time, balance, CAST(loaded_at AS DATE) AS batch,
         NULLIF(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), '') AS currency
  FROM ledger WHERE txn_time IS NOT NULL),
part AS (
  SELECT e, account_id, currency, greatest(batch, e) AS batch, max((txn_time, txn_id)) AS latest
  FROM post JOIN ends ON txn_time <= CAST(e AS TIMESTAMP) GROUP BY ALL),
step AS (
  SELECT *, max(latest) OVER (PARTITION BY e, account_id, currency ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM part),
held AS (
  SELECT e, account_id, currency, max(latest) AS latest,
         CAST(count(*) FILTER (batch > e AND (before IS NULL OR latest > before)) AS INTEGER) AS revisions,
         max(batch) FILTER (batch > e AND (before IS NULL OR latest > before)) AS last_revised
  FROM step GROUP BY ALL)
SELECT e AS month_end, h.account_id, h.currency, p.txn_id, p.txn_time, p.balance, revisions, last_revised
FROM held h JOIN post p ON p.txn_id = latest[2]
