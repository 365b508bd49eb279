SELECT trade_date, ticker, close,
       CASE WHEN pf <> 0 THEN (f::DOUBLE / pf - 1) * 100 END AS return_pct
FROM (
  SELECT *, lag(f) OVER (PARTITION BY ticker ORDER BY trade_date) AS pf
  FROM (
    SELECT trade_date, ticker, close,
           last_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY trade_date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f
    FROM (
      SELECT *, row_number() OVER (PARTITION BY trade_date, ticker ORDER BY batch_id DESC, seq DESC) AS rn
      FROM price_bars
    ) WHERE rn = 1
  )
)
