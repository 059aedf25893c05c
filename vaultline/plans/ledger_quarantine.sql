-- Postings without a business time, once per txn_id.
SELECT DISTINCT txn_id, 'missing_txn_time' AS reason, account_id, currency, balance, loaded_at
FROM ledger WHERE txn_time IS NULL
