-- with: params, kospi
SELECT date, ticker, name, close,
       CASE WHEN pf <> 0 THEN (f::DOUBLE / pf - 1) * 100 END AS return_pct
FROM (
  SELECT *, lag(f) OVER (PARTITION BY ticker ORDER BY date) AS pf
  FROM (
    SELECT p.trade_date AS date, p.ticker, k.name, p.close,
           last_value(p.close IGNORE NULLS) OVER (PARTITION BY p.ticker ORDER BY p.trade_date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f
    FROM (
      SELECT b.*, row_number() OVER (PARTITION BY trade_date, ticker ORDER BY batch_id DESC, seq DESC) AS rn
      FROM price_bars b, params WHERE trade_date BETWEEN as_of - 365 AND as_of
    ) p JOIN kospi k ON p.ticker = k.ticker
    WHERE rn = 1
  )
)
