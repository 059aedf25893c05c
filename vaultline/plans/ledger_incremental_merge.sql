-- The merged posting table equals the clean load: one row per txn_id with a business time.
SELECT DISTINCT txn_id, account_id,
       NULLIF(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), '') AS currency,
       txn_time, CAST(txn_time AS DATE) AS txn_date, balance, loaded_at
FROM ledger WHERE txn_time IS NOT NULL
