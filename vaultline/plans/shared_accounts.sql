-- Demand accounts held by two or more customers.
SELECT account_id, count(*) AS holders, list_sort(list(customer_id)) AS customer_ids,
       list_sort(list_distinct(list(NULLIF(upper(regexp_replace(customer_kind, '^\s+|\s+$', '', 'g')), '')))) AS kinds
FROM customers WHERE account_id IS NOT NULL GROUP BY account_id HAVING count(*) >= 2
