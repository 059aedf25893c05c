-- Quotes that no rate can come from, with the first check that fails.
WITH quote AS (
  SELECT DISTINCT *, NULLIF(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), '') AS clean FROM exchange_rates)
SELECT rate_id,
       CASE WHEN rate_date IS NULL THEN 'missing_date' WHEN clean IS NULL THEN 'missing_currency'
            WHEN clean = 'VND' THEN 'domestic_currency' WHEN rate IS NULL THEN 'missing_rate'
            ELSE 'rate_not_positive' END AS reason,
       rate_date, currency, rate
FROM quote WHERE NOT COALESCE(rate_date IS NOT NULL AND clean <> 'VND' AND rate > 0, FALSE)
