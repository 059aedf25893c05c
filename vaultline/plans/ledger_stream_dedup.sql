-- The streamed posting table holds each txn_id with a business time once.
SELECT DISTINCT txn_id, account_id,
       NULLIF(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), '') AS currency,
       txn_time, balance, loaded_at
FROM ledger WHERE txn_time IS NOT NULL
