-- with: monthly, clean
WITH ts AS (
  SELECT DISTINCT ticker, sector FROM clean WHERE sector IS NOT NULL
), nxt AS (
  SELECT (month - INTERVAL 1 MONTH)::DATE AS month, ticker, monthly_return AS next_return
  FROM monthly WHERE monthly_return IS NOT NULL
), r AS (
  SELECT n.month, t.sector, n.ticker, n.next_return FROM nxt n JOIN ts t ON n.ticker = t.ticker
), s AS (
  SELECT month, sector, avg(next_return) AS sector_return FROM r GROUP BY 1, 2
)
SELECT s.month, count(*)::BIGINT AS sectors,
       (SELECT count(DISTINCT ticker) FROM r WHERE r.month = s.month)::BIGINT AS tickers,
       avg(sector_return) AS portfolio_return
FROM s GROUP BY s.month
