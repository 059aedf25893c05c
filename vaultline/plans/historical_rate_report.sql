-- The two-date report at 2024-06-30 and 2023-12-31, each at its own day's rates.
-- Lines are summed exactly, then rounded; headings add up the rounded lines.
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
rated AS (
  SELECT s.slot, 'demand' AS product, account_id AS owner, cur, CAST(amount AS DECIMAL(30,2)) * CAST(CASE WHEN cur = 'VND' THEN 1 ELSE COALESCE(q.rate, CASE cur WHEN 'USD' THEN 25000 WHEN 'EUR' THEN 33000 ELSE 20000 END) END AS DECIMAL(8,2)) AS vnd
  FROM snap s LEFT JOIN quote q USING (slot, cur)
  UNION ALL
  SELECT l.slot, product, customer_id, cur, CAST(amount AS DECIMAL(30,2)) * CAST(CASE WHEN cur = 'VND' THEN 1 ELSE COALESCE(q.rate, CASE cur WHEN 'USD' THEN 25000 WHEN 'EUR' THEN 33000 ELSE 20000 END) END AS DECIMAL(8,2))
  FROM live l LEFT JOIN quote q USING (slot, cur)),
owned AS (
  SELECT slot, product, vnd, upper(trim(customer_kind, E' \t\n\v\f\r')) AS kind, upper(trim(business_type_code, E' \t\n\v\f\r')) AS code
  FROM rated JOIN customers c ON owner = CASE product WHEN 'demand' THEN c.account_id ELSE c.customer_id END),
fact AS (
  SELECT slot, CASE product WHEN 'demand' THEN 1 ELSE 2 END AS sec, CASE WHEN cur = 'VND' THEN 1 ELSE 2 END AS sub, vnd FROM rated
  UNION ALL
  SELECT slot, 3, type_id, vnd FROM owned JOIN business_types b ON code = upper(trim(b.business_type_code, E' \t\n\v\f\r')) WHERE product <> 'savings'
  UNION ALL
  SELECT slot, 4, 0, vnd FROM owned WHERE kind = 'CN' AND product <> 'term'),
summed AS (
  SELECT sec, sub, round(COALESCE(sum(vnd) FILTER (slot = 'o'), 0), 2) AS o, round(COALESCE(sum(vnd) FILTER (slot = 'c'), 0), 2) AS c
  FROM fact GROUP BY sec, sub),
named(sec, sub, section, item) AS (
  VALUES (1, 1, 'I', 'I.1 Tiền gửi không kỳ hạn bằng VND'), (1, 2, 'I', 'I.2 Tiền gửi không kỳ hạn bằng ngoại tệ'),
         (2, 1, 'II', 'II.1 Tiền gửi có kỳ hạn bằng VND'), (2, 2, 'II', 'II.2 Tiền gửi có kỳ hạn bằng ngoại tệ')
  UNION ALL SELECT 3, type_id, 'III', 'III.' || type_id || ' ' || COALESCE(type_name, '') FROM business_types),
detail AS (SELECT sec, sub, section, item, COALESCE(o, 0) AS o, COALESCE(c, 0) AS c FROM named LEFT JOIN summed USING (sec, sub)),
heading AS (
  SELECT sec, 0 AS sub, section, ['TIỀN GỬI KHÔNG KỲ HẠN', 'TIỀN GỬI CÓ KỲ HẠN', 'TIỀN GỬI CỦA CÁC TỔ CHỨC KINH TẾ'][sec] AS item,
         sum(o) AS o, sum(c) AS c FROM detail GROUP BY sec, section),
indiv AS (
  SELECT 4 AS sec, 0 AS sub, 'IV' AS section, 'TIỀN GỬI CỦA CÁC CÁ NHÂN' AS item, COALESCE(max(o), 0) AS o, COALESCE(max(c), 0) AS c
  FROM summed WHERE sec = 4),
lines AS (
  SELECT d.*, h.o AS ho, h.c AS hc FROM detail d JOIN heading h USING (sec)
  UNION ALL SELECT *, o, c FROM heading
  UNION ALL SELECT *, o, c FROM indiv),
cents AS (
  SELECT *, CAST(o * 100 AS HUGEINT) AS on_, CAST(ho * 100 AS HUGEINT) AS od,
            CAST(c * 100 AS HUGEINT) AS cn, CAST(hc * 100 AS HUGEINT) AS cd FROM lines)
SELECT CAST(row_number() OVER (ORDER BY sec, sub) AS INTEGER) AS line_no, section, item,
  CAST(o AS DECIMAL(18,2)) AS opening_amount,
  CASE WHEN sub = 0 THEN CAST(100 AS DECIMAL(18,2)) WHEN od = 0 THEN NULL
       ELSE CAST(sign(on_) * sign(od) * ((20000 * abs(on_) + abs(od)) // (2 * abs(od))) / 100 AS DECIMAL(18,2)) END AS opening_pct,
  CAST(c AS DECIMAL(18,2)) AS closing_amount,
  CASE WHEN sub = 0 THEN CAST(100 AS DECIMAL(18,2)) WHEN cd = 0 THEN NULL
       ELSE CAST(sign(cn) * sign(cd) * ((20000 * abs(cn) + abs(cd)) // (2 * abs(cd))) / 100 AS DECIMAL(18,2)) END AS closing_pct
FROM cents
