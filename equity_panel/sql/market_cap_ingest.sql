-- with: kospi
SELECT m.trade_date AS date, m.ticker, k.name, m.market_cap, m.volume, m.traded_value, m.batch_id, m.seq
FROM market_caps_raw m JOIN kospi k ON m.ticker = k.ticker
WHERE m.trade_date BETWEEN DATE '2024-01-02' AND DATE '2024-12-30'
