-- with: cross_section, monthly, clean
WITH scores AS (
  SELECT 'value_pbr' AS factor, month, ticker, pbr AS score FROM cross_section WHERE pbr > 0
  UNION ALL
  SELECT 'momentum_6m', c.month, c.ticker, CASE WHEN p6.close <> 0 THEN c.close::DOUBLE / p6.close - 1 END
  FROM cross_section c
  LEFT JOIN cross_section p6 ON p6.ticker = c.ticker AND p6.month = (c.month - INTERVAL 6 MONTH)::DATE
  UNION ALL
  SELECT 'size', month, ticker, market_cap::DOUBLE FROM cross_section
), nxt AS (
  SELECT (month - INTERVAL 1 MONTH)::DATE AS month, ticker, monthly_return AS next_return FROM monthly
), ts AS (
  SELECT DISTINCT ticker, sector FROM clean WHERE sector IS NOT NULL
), b AS (
  SELECT s.factor, s.month, t.sector, s.ticker,
         ntile(5) OVER (PARTITION BY s.factor, s.month, t.sector ORDER BY s.score, s.ticker) AS bucket
  FROM scores s JOIN ts t ON s.ticker = t.ticker WHERE s.score IS NOT NULL
)
SELECT b.factor, b.month, b.sector, b.bucket::INTEGER AS bucket, count(*)::BIGINT AS tickers,
       avg(n.next_return) AS mean_next_return
FROM b LEFT JOIN nxt n ON n.month = b.month AND n.ticker = b.ticker
GROUP BY 1, 2, 3, 4
