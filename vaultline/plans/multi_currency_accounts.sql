-- Accounts posting in two or more currencies (NULL is a currency of its own).
WITH p AS (
  SELECT DISTINCT txn_id, account_id, NULLIF(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), '') AS currency, txn_time
  FROM ledger WHERE txn_time IS NOT NULL),
last AS (
  SELECT account_id, currency AS last_currency FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY txn_time DESC, txn_id DESC) AS rn FROM p)
  WHERE rn = 1),
agg AS (
  SELECT account_id, list_sort(list_distinct(list(currency)), 'ASC', 'NULLS LAST')
           || CASE WHEN bool_or(currency IS NULL) THEN [NULL::VARCHAR] ELSE [] END AS currencies,
         count(*) AS postings
  FROM p GROUP BY account_id)
SELECT agg.account_id, currencies, postings, last_currency
FROM agg JOIN last USING (account_id) WHERE len(currencies) >= 2
