-- with: price_store, price_window
WITH supplied AS (
  SELECT trade_date AS date, ticker, batch_id FROM price_bars
  QUALIFY row_number() OVER (PARTITION BY trade_date, ticker ORDER BY batch_id DESC, seq DESC) = 1
), caps AS (
  SELECT trade_date AS date, ticker, market_cap, shares_out FROM market_caps_raw
  QUALIFY row_number() OVER (PARTITION BY trade_date, ticker ORDER BY batch_id DESC, seq DESC) = 1
)
SELECT date, ticker, p.close, c.market_cap / c.shares_out AS implied_close,
       s.batch_id IN (SELECT batch_id FROM fetch_requests WHERE dataset = 'price') AS from_refresh
FROM price_store p JOIN caps c USING (date, ticker) JOIN supplied s USING (date, ticker)
WHERE c.shares_out > 0 AND abs(p.close - c.market_cap / c.shares_out) > 0.5
