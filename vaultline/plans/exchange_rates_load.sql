-- One rate per currency and calendar day of 2021 to 2024: the latest valid quote by the day.
WITH quote AS (
  SELECT DISTINCT rate_id, rate_date, rate,
         NULLIF(upper(regexp_replace(currency, '^\s+|\s+$', '', 'g')), '') AS currency
  FROM exchange_rates),
valid AS (SELECT * FROM quote WHERE rate_date IS NOT NULL AND rate > 0 AND currency <> 'VND'),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2021-01-01', DATE '2025-01-01', INTERVAL 1 DAY) AS t(d))
SELECT day, currency, arg_max(rate, (rate_date, rate_id)) AS rate, max(rate_date) AS quote_date
FROM days JOIN valid ON rate_date <= day GROUP BY day, currency
