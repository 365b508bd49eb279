
WITH u AS (SELECT ticker, name FROM ticker_universe WHERE market = 'KOSPI'),
b AS (
  SELECT p.trade_date AS date, p.ticker, u.name, p.close FROM (
    SELECT *, row_number() OVER (PARTITION BY trade_date, ticker ORDER BY batch_id DESC, seq DESC) AS rn
    FROM price_bars
  ) p JOIN u ON p.ticker = u.ticker WHERE rn = 1
)
SELECT date, ticker, name, close,
       CASE WHEN pf <> 0 THEN (f::DOUBLE / pf - 1) * 100 END AS return_pct
FROM (
  SELECT *, lag(f) OVER (PARTITION BY ticker ORDER BY date) AS pf
  FROM (
    SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f
    FROM b
  )
)
