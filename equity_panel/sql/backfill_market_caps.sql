-- with: params, kospi
SELECT m.trade_date AS date, m.ticker, k.name, m.market_cap, m.volume, m.traded_value
FROM (
  SELECT *, row_number() OVER (PARTITION BY trade_date, ticker ORDER BY batch_id DESC, seq DESC) AS rn
  FROM market_caps_raw, params WHERE trade_date BETWEEN as_of - 365 AND as_of
) m JOIN kospi k ON m.ticker = k.ticker
WHERE rn = 1
