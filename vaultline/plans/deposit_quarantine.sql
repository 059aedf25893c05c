-- Deposits with a missing or empty live interval and the first failed check.
SELECT DISTINCT product, deposit_id,
       CASE WHEN start_date IS NULL THEN 'missing_start'
            WHEN maturity_date IS NULL THEN 'missing_maturity'
            ELSE 'maturity_not_after_start' END AS reason,
       customer_id, amount, start_date, maturity_date
FROM (SELECT 'term' AS product, * FROM term_deposits UNION ALL SELECT 'savings', * FROM savings_deposits)
WHERE start_date IS NULL OR maturity_date IS NULL OR maturity_date <= start_date
