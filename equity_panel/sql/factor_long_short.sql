-- with: cross_section, monthly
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
), b AS (
  SELECT s.factor, s.month, s.ticker,
         ntile(5) OVER (PARTITION BY s.factor, s.month ORDER BY s.score, s.ticker) AS bucket
  FROM scores s WHERE s.score IS NOT NULL
), q AS (
  SELECT b.factor, b.month, b.bucket, avg(n.next_return) AS m
  FROM b LEFT JOIN nxt n ON n.month = b.month AND n.ticker = b.ticker
  GROUP BY 1, 2, 3
), legs AS (
  SELECT factor, month,
         max(CASE WHEN bucket = CASE WHEN factor = 'momentum_6m' THEN 5 ELSE 1 END THEN m END)
         - max(CASE WHEN bucket = CASE WHEN factor = 'momentum_6m' THEN 1 ELSE 5 END THEN m END) AS spread
  FROM q GROUP BY 1, 2
)
SELECT factor, month, spread,
       CASE WHEN spread IS NOT NULL THEN product(1 + spread) OVER (PARTITION BY factor ORDER BY month
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS cum_growth
FROM legs
