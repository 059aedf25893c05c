-- Each posting's end as it was known, tried at every moment at which a posting of its account and currency arrived.
WITH post AS (
  SELECT DISTINCT txn_id, account_id, txn_time, balance, loaded_at,
         NULLIF(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), '') AS currency
  FROM ledger WHERE txn_time IS NOT NULL),
later AS (
  SELECT p.txn_id, n.txn_time AS ends, greatest(n.loaded_at, p.loaded_at) AS moment
  FROM post p JOIN post n ON n.account_id = p.account_id AND n.currency IS NOT DISTINCT FROM p.currency AND (n.txn_time, n.txn_id) > (p.txn_time, p.txn_id)),
first_end AS (SELECT txn_id, moment, min(ends) AS ends FROM later GROUP BY ALL),
known AS (
  SELECT txn_id, moment, min(ends) OVER (PARTITION BY txn_id ORDER BY moment) AS ends FROM first_end
  UNION ALL
  SELECT txn_id, loaded_at, NULL FROM post p WHERE NOT EXISTS (SELECT 1 FROM first_end f WHERE f.txn_id = p.txn_id AND f.moment = p.loaded_at)),
change AS (
  SELECT * FROM (SELECT *, lag(ends) OVER w AS before, row_number() OVER w AS n FROM known WINDOW w AS (PARTITION BY txn_id ORDER BY moment))
  WHERE n = 1 OR ends IS DISTINCT FROM before),
span AS (SELECT txn_id, ends, moment, lead(moment) OVER (PARTITION BY txn_id ORDER BY moment) AS until FROM change)
SELECT txn_id, account_id, currency, balance, txn_time AS valid_from, ends AS valid_to, moment AS known_from, until AS known_to
FROM span JOIN post USING (txn_id) WHERE ends IS NULL OR ends > txn_time
