-- with: params, end_day, kospi, kospi_fund, price_store, fund_store, mcap_store
SELECT 'price' AS dataset,
  (SELECT count(*) FROM price_bars, params, end_day WHERE trade_date BETWEEN as_of - 365 AND e
     AND ticker IN (SELECT ticker FROM kospi))::BIGINT AS rows_loaded,
  (SELECT count(*) FROM price_store)::BIGINT AS rows_stored,
  (SELECT count(*) FROM kospi)::BIGINT AS universe_size
UNION ALL
SELECT 'fundamental',
  (SELECT count(*) FROM fundamentals_raw, params, end_day WHERE trade_date BETWEEN as_of - 365 AND e
     AND ticker IN (SELECT ticker FROM kospi_fund))::BIGINT,
  (SELECT count(*) FROM fund_store)::BIGINT,
  (SELECT count(*) FROM kospi_fund)::BIGINT
UNION ALL
SELECT 'market_cap',
  (SELECT count(*) FROM market_caps_raw, params, end_day WHERE trade_date BETWEEN as_of - 365 AND e
     AND ticker IN (SELECT ticker FROM kospi))::BIGINT,
  (SELECT count(*) FROM mcap_store)::BIGINT,
  (SELECT count(*) FROM kospi)::BIGINT
