
WITH RECURSIVE runs AS (
  SELECT row_number() OVER (ORDER BY window_end) AS k, window_end AS e, b
  FROM (SELECT window_end, max(batch_id) AS b FROM fetch_requests WHERE dataset = 'price' GROUP BY 1)
), bars AS (
  SELECT * FROM price_bars WHERE ticker IN (SELECT ticker FROM ticker_universe WHERE market = 'KOSPI')
), fb AS (
  SELECT trade_date, min(batch_id) AS first_batch FROM bars GROUP BY 1
), walk(k, start_d, e, b, mark) AS (
  SELECT 0::BIGINT, NULL::DATE, NULL::DATE, NULL::BIGINT, NULL::DATE
  UNION ALL
  SELECT r.k, s.start_d, r.e, r.b,
         CASE WHEN n.new_mark IS NULL THEN w.mark
              WHEN w.mark IS NULL THEN n.new_mark
              ELSE greatest(w.mark, n.new_mark) END
  FROM walk w
  JOIN runs r ON r.k = w.k + 1
  CROSS JOIN LATERAL (
    SELECT CASE WHEN w.mark IS NULL THEN r.e + 1 - 365 ELSE w.mark + 1 END AS start_d
  ) s
  CROSS JOIN LATERAL (
    SELECT max(trade_date) AS new_mark FROM fb
    WHERE trade_date BETWEEN s.start_d AND r.e AND first_batch <= r.b
  ) n
), cand AS (
  SELECT p.trade_date, p.ticker, min(w.k) AS k
  FROM bars p JOIN walk w ON w.k > 0 AND p.trade_date BETWEEN w.start_d AND w.e AND p.batch_id <= w.b
  GROUP BY 1, 2
), pick AS (
  SELECT p.trade_date AS date, p.ticker, p.close, w.b AS loaded_by,
         row_number() OVER (PARTITION BY p.trade_date, p.ticker ORDER BY p.batch_id DESC, p.seq DESC) AS rn
  FROM bars p
  JOIN cand c ON p.trade_date = c.trade_date AND p.ticker = c.ticker
  JOIN walk w ON w.k = c.k
  WHERE p.batch_id <= w.b
), s AS (
  SELECT date, ticker, close, loaded_by,
         last_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f
  FROM pick WHERE rn = 1
)
SELECT date, ticker, close,
       CASE WHEN pf <> 0 THEN (f::DOUBLE / pf - 1) * 100 END AS return_pct, loaded_by
FROM (SELECT *, lag(f) OVER (PARTITION BY ticker ORDER BY date) AS pf FROM s)
