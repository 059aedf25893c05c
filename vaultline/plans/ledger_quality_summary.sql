-- Monthly (by arrival) counts of each kind of ledger defect, over raw rows.
WITH l AS (
  SELECT *, date_trunc('month', loaded_at)::DATE AS month,
         NULLIF(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), '') AS code FROM ledger),
d AS (
  SELECT month, 'null_time' AS defect FROM l WHERE txn_time IS NULL
  UNION ALL SELECT month, 'null_balance' FROM l WHERE balance IS NULL
  UNION ALL SELECT month, 'negative_balance' FROM l WHERE balance < 0
  UNION ALL SELECT month, 'null_currency' FROM l WHERE code IS NULL
  UNION ALL SELECT month, 'unlisted_currency' FROM l WHERE code IS NOT NULL AND code NOT IN ('VND', 'USD', 'EUR')
  UNION ALL SELECT month, 'untidy_currency' FROM l
    WHERE currency IS NOT NULL AND upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')) <> currency
  UNION ALL SELECT month, 'late' FROM l WHERE loaded_at > txn_time + INTERVAL 1 DAY)
SELECT month, defect, count(*) AS rows FROM d GROUP BY month, defect
UNION ALL
SELECT month, 'redelivered', sum(n - 1) FROM (SELECT txn_id, month, count(*) AS n FROM l GROUP BY txn_id, month)
WHERE n > 1 GROUP BY month
