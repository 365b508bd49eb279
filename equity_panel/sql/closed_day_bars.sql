
SELECT DISTINCT ON (batch_id, seq) batch_id, seq, trade_date, ticker, close,
       trade_date IN (SELECT day FROM market_days) AS in_calendar
FROM price_bars
WHERE trade_date NOT IN (SELECT day FROM market_days WHERE is_open)
