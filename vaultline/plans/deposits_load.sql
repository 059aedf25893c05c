-- Clean deposits: distinct (product, deposit_id) with maturity after start.
SELECT DISTINCT product, deposit_id, customer_id,
       NULLIF(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), '') AS currency,
       amount, start_date, maturity_date
FROM (SELECT 'term' AS product, * FROM term_deposits UNION ALL SELECT 'savings', * FROM savings_deposits)
WHERE start_date IS NOT NULL AND maturity_date IS NOT NULL AND maturity_date > start_date
