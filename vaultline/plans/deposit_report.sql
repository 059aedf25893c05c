-- The corrected two-date report at opening 2024-06-30 and closing 2023-12-31.
-- Sections I and II count every account and deposit; III and IV go through
-- customers. Shares in exact hundredths, half away from zero.
WITH post AS (
  SELECT DISTINCT txn_id, account_id,
         NULLIF(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), '') AS cur, txn_time, balance
  FROM ledger WHERE txn_time IS NOT NULL),
dates(slot, d) AS (VALUES ('o', DATE '2024-06-30'), ('c', DATE '2023-12-31')),
snap AS (
  SELECT slot, account_id, cur, balance FROM (
    SELECT dates.slot, post.*, row_number() OVER (
      PARTITION BY dates.slot, account_id, cur ORDER BY txn_time DESC, txn_id DESC) AS rn
    FROM post JOIN dates ON post.txn_time <= CAST(dates.d AS TIMESTAMP)) WHERE rn = 1),
acct AS (
  SELECT slot, account_id,
         sum(COALESCE(CAST(balance AS DECIMAL(38,2)) * CASE cur WHEN 'VND' THEN 1 WHEN 'USD' THEN 25000
             WHEN 'EUR' THEN 33000 ELSE 20000 END, 0)) AS amt
  FROM snap GROUP BY slot, account_id),
dep AS (
  SELECT 'term' AS product, * FROM (SELECT DISTINCT * FROM term_deposits)
  UNION ALL
  SELECT 'savings' AS product, * FROM (SELECT DISTINCT * FROM savings_deposits)),
live AS (
  SELECT slot, product, customer_id,
         COALESCE(CAST(amount AS DECIMAL(38,2)) * CASE NULLIF(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), '')
             WHEN 'VND' THEN 1 WHEN 'USD' THEN 25000 WHEN 'EUR' THEN 33000 ELSE 20000 END, 0) AS amt
  FROM dep JOIN dates ON start_date <= d AND maturity_date > d),
cust AS (
  SELECT customer_id, account_id,
         NULLIF(upper(regexp_replace(customer_kind, '^\s+|\s+$', '', 'g')), '') AS kind,
         NULLIF(upper(regexp_replace(business_type_code, '^\s+|\s+$', '', 'g')), '') AS code
  FROM customers),
per_cust AS (
  SELECT s.slot, c.customer_id, c.kind, c.code,
         COALESCE((SELECT sum(amt) FROM acct a WHERE a.account_id = c.account_id AND a.slot = s.slot), 0) AS demand,
         COALESCE((SELECT sum(amt) FROM live l WHERE l.customer_id = c.customer_id AND l.slot = s.slot AND l.product = 'term'), 0) AS term,
         COALESCE((SELECT sum(amt) FROM live l WHERE l.customer_id = c.customer_id AND l.slot = s.slot AND l.product = 'savings'), 0) AS savings
  FROM cust c CROSS JOIN (VALUES ('o'), ('c')) AS s(slot)),
bt AS (
  SELECT type_id, NULLIF(upper(regexp_replace(business_type_code, '^\s+|\s+$', '', 'g')), '') AS code, type_name
  FROM business_types)
, sec1 AS (
  SELECT slot, CASE WHEN cur = 'VND' THEN 'VND' ELSE 'FOREIGN' END AS bucket,
         COALESCE(CAST(balance AS DECIMAL(38,2)) * CASE cur WHEN 'VND' THEN 1 WHEN 'USD' THEN 25000
                  WHEN 'EUR' THEN 33000 ELSE 20000 END, 0) AS amt FROM snap),
sec2 AS (
  SELECT slot, CASE WHEN NULLIF(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), '') = 'VND' THEN 'VND' ELSE 'FOREIGN' END AS bucket,
         COALESCE(CAST(amount AS DECIMAL(38,2)) * CASE NULLIF(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), '')
             WHEN 'VND' THEN 1 WHEN 'USD' THEN 25000 WHEN 'EUR' THEN 33000 ELSE 20000 END, 0) AS amt
  FROM dep JOIN dates ON start_date <= d AND maturity_date > d),
detail AS (
  SELECT 1 AS sec, 1 AS sub, 'I' AS section, 'I.1 Tiền gửi không kỳ hạn bằng VND' AS item,
         COALESCE((SELECT sum(amt) FROM sec1 WHERE bucket = 'VND' AND slot = 'o'), 0) AS o,
         COALESCE((SELECT sum(amt) FROM sec1 WHERE bucket = 'VND' AND slot = 'c'), 0) AS c
  UNION ALL
  SELECT 1, 2, 'I', 'I.2 Tiền gửi không kỳ hạn bằng ngoại tệ',
         COALESCE((SELECT sum(amt) FROM sec1 WHERE bucket = 'FOREIGN' AND slot = 'o'), 0),
         COALESCE((SELECT sum(amt) FROM sec1 WHERE bucket = 'FOREIGN' AND slot = 'c'), 0)
  UNION ALL
  SELECT 2, 1, 'II', 'II.1 Tiền gửi có kỳ hạn bằng VND',
         COALESCE((SELECT sum(amt) FROM sec2 WHERE bucket = 'VND' AND slot = 'o'), 0),
         COALESCE((SELECT sum(amt) FROM sec2 WHERE bucket = 'VND' AND slot = 'c'), 0)
  UNION ALL
  SELECT 2, 2, 'II', 'II.2 Tiền gửi có kỳ hạn bằng ngoại tệ',
         COALESCE((SELECT sum(amt) FROM sec2 WHERE bucket = 'FOREIGN' AND slot = 'o'), 0),
         COALESCE((SELECT sum(amt) FROM sec2 WHERE bucket = 'FOREIGN' AND slot = 'c'), 0)
  UNION ALL
  SELECT 3, bt.type_id, 'III', 'III.' || bt.type_id || ' ' || COALESCE(bt.type_name, ''),
         COALESCE((SELECT sum(term + demand) FROM per_cust p WHERE p.code = bt.code AND slot = 'o'), 0),
         COALESCE((SELECT sum(term + demand) FROM per_cust p WHERE p.code = bt.code AND slot = 'c'), 0)
  FROM bt),
heading AS (
  SELECT sec, 0 AS sub, section,
         CASE section WHEN 'I' THEN 'TIỀN GỬI KHÔNG KỲ HẠN' WHEN 'II' THEN 'TIỀN GỬI CÓ KỲ HẠN'
              ELSE 'TIỀN GỬI CỦA CÁC TỔ CHỨC KINH TẾ' END AS item,
         sum(o) AS o, sum(c) AS c
  FROM detail GROUP BY sec, section
  UNION ALL SELECT 3, 0, 'III', 'TIỀN GỬI CỦA CÁC TỔ CHỨC KINH TẾ', 0, 0 WHERE NOT EXISTS (SELECT 1 FROM bt)),
indiv AS (
  SELECT 4 AS sec, 0 AS sub, 'IV' AS section, 'TIỀN GỬI CỦA CÁC CÁ NHÂN' AS item,
         COALESCE((SELECT sum(savings + demand) FROM per_cust WHERE kind = 'CN' AND slot = 'o'), 0) AS o,
         COALESCE((SELECT sum(savings + demand) FROM per_cust WHERE kind = 'CN' AND slot = 'c'), 0) AS c),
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
