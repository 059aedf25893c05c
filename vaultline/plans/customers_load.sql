-- Clean customers: kind CN/DN, clean code resolved to a type; the name keeps
-- only white-space clean-up here (Unicode normalisation is checked elsewhere).
WITH c AS (
  SELECT customer_id, account_id,
         CASE WHEN upper(regexp_replace(customer_kind, '^\s+|\s+$', '', 'g')) IN ('CN', 'DN')
              THEN upper(regexp_replace(customer_kind, '^\s+|\s+$', '', 'g')) END AS customer_kind,
         NULLIF(upper(regexp_replace(business_type_code, '^\s+|\s+$', '', 'g')), '') AS business_type_code,
         regexp_replace(regexp_replace(nfc_normalize(customer_name), '\s+', ' ', 'g'), '^ | $', '', 'g') AS customer_name
  FROM customers),
t AS (SELECT type_id, upper(regexp_replace(business_type_code, '^\s+|\s+$', '', 'g')) AS code FROM business_types)
SELECT c.customer_id, c.account_id, c.customer_kind, c.business_type_code, t.type_id, c.customer_name
FROM c LEFT JOIN t ON c.business_type_code = t.code
