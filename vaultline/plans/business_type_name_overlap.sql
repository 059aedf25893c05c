-- Ordered pairs of business types whose trimmed, lower-cased name equals or contains another's.
WITH t AS (
  SELECT type_id, lower(regexp_replace(type_name, '^\s+|\s+$', '', 'g')) AS name
  FROM business_types WHERE type_name IS NOT NULL)
SELECT o.type_id AS outer_type_id, i.type_id AS inner_type_id,
       CASE WHEN o.name = i.name THEN 'equal' ELSE 'contains' END AS relation
FROM t o JOIN t i ON o.type_id <> i.type_id AND contains(o.name, i.name)
