-- Each business type's report label matched to the type names it contains
-- as a case-insensitive LIKE pattern without trailing blanks; the longest name
-- wins, then the alphabetically first in lower case. The name is given as stored.
WITH cand AS (
  SELECT upper(rtrim(type_name)) AS k, min(type_name) AS stored, min(rtrim(type_name)) AS name
  FROM business_types WHERE type_name IS NOT NULL GROUP BY upper(rtrim(type_name))),
lab AS (SELECT type_id, 'III.' || type_id || ' ' || COALESCE(type_name, '') AS label FROM business_types),
m AS (
  SELECT lab.type_id, lab.label, cand.stored,
         row_number() OVER (PARTITION BY lab.type_id ORDER BY length(cand.name) DESC, lower(cand.name)) AS rn,
         count(cand.name) OVER (PARTITION BY lab.type_id) AS matches
  FROM lab LEFT JOIN cand ON lower(lab.label) LIKE '%' || lower(cand.name) || '%')
SELECT type_id, label, stored AS matched_name, matches FROM m WHERE rn = 1
