-- Seven counts of broken references between the source tables.
WITH code AS (
  SELECT customer_id, NULLIF(upper(regexp_replace(business_type_code, '^\s+|\s+$', '', 'g')), '') AS c FROM customers),
types AS (SELECT upper(regexp_replace(business_type_code, '^\s+|\s+$', '', 'g')) AS c FROM business_types)
SELECT 'term_unknown_customer' AS check_name, count(DISTINCT deposit_id) AS violations FROM term_deposits
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
UNION ALL SELECT 'savings_unknown_customer', count(DISTINCT deposit_id) FROM savings_deposits
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
UNION ALL SELECT 'term_null_customer', count(DISTINCT deposit_id) FROM term_deposits WHERE customer_id IS NULL
UNION ALL SELECT 'savings_null_customer', count(DISTINCT deposit_id) FROM savings_deposits WHERE customer_id IS NULL
UNION ALL SELECT 'account_without_postings', count(DISTINCT account_id) FROM customers
  WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM ledger)
UNION ALL SELECT 'postings_without_customer', count(DISTINCT account_id) FROM ledger
  WHERE account_id NOT IN (SELECT account_id FROM customers WHERE account_id IS NOT NULL)
UNION ALL SELECT 'unknown_business_type', count(DISTINCT customer_id) FROM code
  WHERE c IS NOT NULL AND c NOT IN (SELECT c FROM types)
