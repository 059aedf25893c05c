-- Per business type (and type NULL for unmatched codes): customers by kind and with an account.
WITH c AS (
  SELECT customer_id, account_id, NULLIF(upper(regexp_replace(customer_kind, '^\s+|\s+$', '', 'g')), '') AS kind,
         NULLIF(upper(regexp_replace(business_type_code, '^\s+|\s+$', '', 'g')), '') AS code FROM customers),
t AS (SELECT type_id, NULLIF(upper(regexp_replace(business_type_code, '^\s+|\s+$', '', 'g')), '') AS code FROM business_types),
j AS (SELECT t.type_id, c.* FROM c LEFT JOIN t ON c.code = t.code WHERE c.code IS NOT NULL)
SELECT t.type_id, t.code AS business_type_code,
       (SELECT count(*) FROM j WHERE j.type_id = t.type_id AND kind = 'CN') AS individuals,
       (SELECT count(*) FROM j WHERE j.type_id = t.type_id AND kind = 'DN') AS organisations,
       (SELECT count(*) FROM j WHERE j.type_id = t.type_id AND COALESCE(kind, '') NOT IN ('CN', 'DN')) AS unknown_kind,
       (SELECT count(account_id) FROM j WHERE j.type_id = t.type_id) AS with_account
FROM t
UNION ALL
SELECT NULL, NULL, count(*) FILTER (WHERE kind = 'CN'), count(*) FILTER (WHERE kind = 'DN'),
       count(*) FILTER (WHERE COALESCE(kind, '') NOT IN ('CN', 'DN')), count(account_id)
FROM j WHERE type_id IS NULL
