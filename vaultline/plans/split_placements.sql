-- Placements below 1,000,000,000 dong that reach it together within 7 days.
WITH v AS (
  SELECT customer_id, start_date, maturity_date,
         COALESCE(CAST(amount AS DECIMAL(38,2)) * CASE currency WHEN 'VND' THEN 1 WHEN 'USD' THEN 25000 WHEN 'EUR' THEN 33000 ELSE 20000 END, 0) AS amount_vnd
  FROM (SELECT DISTINCT product, deposit_id, customer_id, COALESCE(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), '') AS currency, amount, start_date, maturity_date
        FROM (SELECT 'term' AS product, * FROM term_deposits UNION ALL SELECT 'savings', * FROM savings_deposits)
        WHERE maturity_date > start_date AND customer_id IS NOT NULL)),
small AS (SELECT * FROM v WHERE amount_vnd > 0 AND amount_vnd < 1000000000),
ends AS (SELECT DISTINCT customer_id, start_date AS window_end FROM small)
SELECT e.customer_id, e.window_end, min(s.start_date) AS first_start, count(*) AS placements, CAST(sum(s.amount_vnd) AS DECIMAL(38,2)) AS amount_vnd
FROM ends e JOIN small s ON s.customer_id = e.customer_id AND s.start_date BETWEEN e.window_end - 6 AND e.window_end
GROUP BY ALL HAVING count(*) >= 2 AND sum(s.amount_vnd) >= 1000000000
