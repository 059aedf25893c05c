-- Per business date: postings, late postings (delay of a day or more), max delay, share.
WITH p AS (SELECT DISTINCT txn_id, txn_time, loaded_at FROM ledger WHERE txn_time IS NOT NULL)
SELECT CAST(txn_time AS DATE) AS txn_date, count(*) AS postings,
       count(*) FILTER (WHERE CAST(loaded_at AS DATE) - CAST(txn_time AS DATE) >= 1) AS late_postings,
       CAST(max(CAST(loaded_at AS DATE) - CAST(txn_time AS DATE)) AS INTEGER) AS max_delay_days,
       count(*) FILTER (WHERE CAST(loaded_at AS DATE) - CAST(txn_time AS DATE) >= 1) / count(*) AS late_share
FROM p GROUP BY 1
