-- with: price_store, excluded
SELECT date, ticker, close, return_pct, growth,
       product(growth) OVER (PARTITION BY ticker ORDER BY date
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_return
FROM (
  SELECT date, ticker, close, coalesce(return_pct, 0) AS return_pct,
         coalesce(return_pct, 0) / 100 + 1 AS growth
  FROM price_store WHERE ticker NOT IN (SELECT ticker FROM excluded)
)
