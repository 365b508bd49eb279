-- with: clean
WITH days AS (
  SELECT date, ticker,
         product(return_pct / 100 + 1) OVER (PARTITION BY ticker ORDER BY date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_return
  FROM (SELECT DISTINCT date, ticker, return_pct FROM clean)
)
SELECT c.date, c.ticker, c.sector, c.close, c.return_pct, d.cum_return
FROM clean c JOIN days d ON c.date = d.date AND c.ticker = d.ticker
