-- The change in deposits from 2024-06-30 to 2023-12-31 per product and currency, split into money and rates.
WITH dates(slot, d) AS (VALUES ('o', DATE '2024-06-30'), ('c', DATE '2023-12-31')),
quote AS (
  SELECT slot, NULLIF(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), '') AS cur,
         arg_max(rate, (rate_date, rate_id)) AS rate
  FROM exchange_rates JOIN dates ON rate_date <= d WHERE rate > 0 GROUP BY ALL),
snap AS (
  SELECT slot, account_id, cur, arg_max(COALESCE(balance, 0), (txn_time, txn_id)) AS amount
  FROM (SELECT *, NULLIF(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), '') AS cur FROM ledger)
  JOIN dates ON txn_time <= CAST(d AS TIMESTAMP) GROUP BY ALL),
live AS (
  SELECT slot, product, customer_id, COALESCE(amount, 0) AS amount,
         NULLIF(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), '') AS cur
  FROM (SELECT DISTINCT 'term' AS product, * FROM term_deposits UNION ALL SELECT DISTINCT 'savings', * FROM savings_deposits)
  JOIN dates ON start_date <= d AND maturity_date > d),
part AS (
  SELECT slot, 'demand' AS product, COALESCE(cur, 'UNKNOWN') AS currency, amount FROM snap
  UNION ALL SELECT slot, product, COALESCE(cur, 'UNKNOWN'), amount FROM live),
total AS (
  SELECT product, currency,
         CAST(COALESCE(sum(amount) FILTER (slot = 'o'), 0) AS DECIMAL(30,2)) AS oa,
         CAST(COALESCE(sum(amount) FILTER (slot = 'c'), 0) AS DECIMAL(30,2)) AS ca
  FROM part GROUP BY product, currency),
fixed AS (SELECT *, CASE currency WHEN 'VND' THEN 1 WHEN 'USD' THEN 25000 WHEN 'EUR' THEN 33000 ELSE 20000 END AS std FROM total),
rated AS (
  SELECT product, currency, oa, ca,
         CAST(CASE WHEN currency IN ('VND', 'UNKNOWN') THEN std ELSE COALESCE(o.rate, std) END AS DECIMAL(8,2)) AS orate,
         CAST(CASE WHEN currency IN ('VND', 'UNKNOWN') THEN std ELSE COALESCE(c.rate, std) END AS DECIMAL(8,2)) AS crate
  FROM fixed LEFT JOIN quote o ON o.cur = currency AND o.slot = 'o' LEFT JOIN quote c ON c.cur = currency AND c.slot = 'c')
SELECT product, currency, oa AS opening_amount, ca AS closing_amount, orate AS opening_rate, crate AS closing_rate,
       oa * orate AS opening_vnd, (ca - oa) * orate AS flow_vnd, ca * (crate - orate) AS rate_vnd, ca * crate AS closing_vnd
FROM rated
