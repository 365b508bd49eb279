SELECT 'price' AS dataset, ticker, max(trade_date) AS latest_date, count(*)::BIGINT AS rows
FROM price_bars GROUP BY ROLLUP (ticker)
UNION ALL
SELECT 'fundamental', ticker, max(trade_date), count(*)::BIGINT FROM fundamentals_raw GROUP BY ROLLUP (ticker)
UNION ALL
SELECT 'market_cap', ticker, max(trade_date), count(*)::BIGINT FROM market_caps_raw GROUP BY ROLLUP (ticker)
