-- with: kospi
SELECT b.trade_date AS date, b.ticker, k.name, b.close, b.batch_id, b.seq
FROM price_bars b JOIN kospi k ON b.ticker = k.ticker
WHERE b.trade_date BETWEEN DATE '2024-01-02' AND DATE '2024-12-30'
