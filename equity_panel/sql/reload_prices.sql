-- with: price_store, kospi
WITH failed AS (
  SELECT DISTINCT ticker
  FROM fetch_requests
  WHERE dataset = 'price' AND window_start <= DATE '2024-12-30' AND window_end >= DATE '2024-01-02'
    AND (error IS NOT NULL OR fields IS NULL OR NOT list_contains(fields, 'close'))
),
reloaded AS (
  SELECT trade_date AS date, ticker, name, close
  FROM (
    SELECT r.trade_date, r.ticker, k.name, r.close,
           row_number() OVER (PARTITION BY r.trade_date, r.ticker ORDER BY batch_id DESC, seq DESC) AS rn
    FROM reload_bars r JOIN kospi k ON r.ticker = k.ticker
    WHERE r.ticker IN (SELECT ticker FROM failed)
      AND r.trade_date BETWEEN DATE '2024-01-02' AND DATE '2024-12-30'
  )
  WHERE rn = 1
),
closes AS (
  SELECT * FROM reloaded
  UNION ALL
  SELECT date, ticker, name, close FROM price_store p
  WHERE NOT EXISTS (SELECT 1 FROM reloaded r WHERE r.date = p.date AND r.ticker = p.ticker)
),
carried AS (
  SELECT *, last_value(close IGNORE NULLS) OVER (
              PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f
  FROM closes
),
previous AS (SELECT *, lag(f) OVER (PARTITION BY ticker ORDER BY date) AS pf FROM carried)
SELECT date, ticker, name, close, CASE WHEN pf <> 0 THEN (f::DOUBLE / pf - 1) * 100 END AS return_pct
FROM previous
