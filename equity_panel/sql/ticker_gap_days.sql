-- with: params, end_day, price_store
WITH u AS (
  SELECT ticker, listed_on FROM ticker_universe, params
  WHERE market = 'KOSPI' AND (delisted_on IS NULL OR delisted_on > as_of)
), d AS (
  SELECT day FROM market_days, params, end_day WHERE is_open AND day BETWEEN as_of - 365 AND e
)
SELECT u.ticker, d.day AS date
FROM u, d
WHERE (u.listed_on IS NULL OR u.listed_on <= d.day)
  AND NOT EXISTS (SELECT 1 FROM price_store p WHERE p.ticker = u.ticker AND p.date = d.day)
