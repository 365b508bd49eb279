-- with: params
SELECT ticker, name, market FROM ticker_universe, params
WHERE market = 'KOSPI' AND (listed_on IS NULL OR listed_on <= as_of)
  AND (delisted_on IS NULL OR delisted_on > as_of)
