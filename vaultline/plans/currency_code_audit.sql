-- Every raw currency spelling per source with its normalised code.
WITH raw AS (
  SELECT 'ledger' AS source, currency FROM ledger
  UNION ALL SELECT 'term_deposits', currency FROM term_deposits
  UNION ALL SELECT 'savings_deposits', currency FROM savings_deposits)
SELECT source, currency AS raw_currency,
       NULLIF(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), '') AS normalised,
       COALESCE(NULLIF(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), '') IN ('VND', 'USD', 'EUR'), false) AS listed,
       count(*) AS rows
FROM raw GROUP BY source, currency
