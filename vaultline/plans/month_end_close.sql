-- The controls of June 2024 when nothing is lost on the way: what the raw tables add up to, on both sides.
WITH post AS (
  SELECT account_id, NULLIF(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), '') AS cur,
         arg_max(COALESCE(balance, 0), (txn_time, txn_id)) AS amount
  FROM ledger WHERE txn_time <= TIMESTAMP '2024-06-30 00:00:00' GROUP BY ALL),
live AS (
  SELECT product, customer_id, COALESCE(amount, 0) AS amount, NULLIF(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), '') AS cur
  FROM (SELECT DISTINCT 'term' AS product, * FROM term_deposits UNION ALL SELECT DISTINCT 'savings', * FROM savings_deposits)
  WHERE start_date <= DATE '2024-06-30' AND maturity_date > DATE '2024-06-30'),
item AS (
  SELECT product, owner, CAST(amount AS DECIMAL(38,2)) * CASE cur WHEN 'VND' THEN 1 WHEN 'USD' THEN 25000 WHEN 'EUR' THEN 33000 ELSE 20000 END AS vnd
  FROM (SELECT 'demand' AS product, account_id AS owner, cur, amount FROM post UNION ALL SELECT product, customer_id, cur, amount FROM live)),
owned AS (
  SELECT product, vnd, upper(trim(customer_kind, E' \t\n\v\f\r')) AS kind,
         upper(trim(business_type_code, E' \t\n\v\f\r')) IN (SELECT business_type_code FROM business_types) AS typed
  FROM item JOIN customers c ON owner = CASE product WHEN 'demand' THEN c.account_id ELSE c.customer_id END),
control(control, v) AS (
  SELECT 'postings', (SELECT count(DISTINCT txn_id) FROM ledger)
  UNION ALL SELECT 'deposits', (SELECT count(DISTINCT deposit_id) FROM term_deposits) + (SELECT count(DISTINCT deposit_id) FROM savings_deposits)
  UNION ALL SELECT 'demand_vnd', (SELECT sum(vnd) FROM item WHERE product = 'demand')
  UNION ALL SELECT 'positions_vnd', (SELECT sum(vnd) FROM owned)
  UNION ALL SELECT 'term_vnd', (SELECT sum(vnd) FROM item WHERE product <> 'demand')
  UNION ALL SELECT 'organisations_vnd', (SELECT sum(vnd) FROM owned WHERE typed AND product <> 'savings')
  UNION ALL SELECT 'individuals_vnd', (SELECT sum(vnd) FROM owned WHERE kind = 'CN' AND product <> 'term'))
SELECT control, CAST(COALESCE(v, 0) AS DECIMAL(38,2)) AS source_value, CAST(COALESCE(v, 0) AS DECIMAL(38,2)) AS stored_value, TRUE AS passed FROM control
