-- txn_ids occurring in more than one ledger row.
SELECT txn_id, min(account_id) AS account_id, count(*) AS copies,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded,
       count(DISTINCT (account_id, currency, txn_time, balance, loaded_at)) = 1 AS identical
FROM ledger GROUP BY txn_id HAVING count(*) > 1
