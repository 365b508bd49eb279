-- with: failed_requests
WITH keys AS (
  SELECT DISTINCT 'price' AS dataset, ticker, trade_date FROM price_bars
  UNION SELECT DISTINCT 'fundamental', ticker, trade_date FROM fundamentals_raw
  UNION SELECT DISTINCT 'market_cap', ticker, trade_date FROM market_caps_raw
), days AS (
  SELECT f.batch_id, f.dataset, f.ticker, f.window_start, f.window_end, d.day
  FROM failed_requests f
  JOIN market_days d ON d.is_open AND d.day BETWEEN f.window_start AND f.window_end
  LEFT JOIN ticker_universe u ON u.ticker = f.ticker
  WHERE (u.listed_on IS NULL OR d.day >= u.listed_on)
    AND (u.delisted_on IS NULL OR d.day < u.delisted_on)
)
SELECT batch_id, dataset, ticker, window_start, window_end, count(*)::BIGINT AS missing_days
FROM days
WHERE NOT EXISTS (SELECT 1 FROM keys k WHERE k.dataset = days.dataset AND k.ticker = days.ticker
                  AND k.trade_date = days.day)
GROUP BY ALL
