-- Customers grouped by shared demand account (each customer holds one account).
SELECT c.customer_id,
       CASE WHEN c.account_id IS NULL THEN c.customer_id
            ELSE (SELECT min(customer_id) FROM customers x WHERE x.account_id = c.account_id) END AS group_id,
       CASE WHEN c.account_id IS NULL THEN 1
            ELSE (SELECT count(*) FROM customers x WHERE x.account_id = c.account_id) END AS group_size
FROM customers c
