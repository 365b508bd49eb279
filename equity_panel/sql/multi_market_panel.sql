-- with: params, end_day, excluded, sector_map
WITH u AS (
  SELECT ticker, name, market FROM ticker_universe, params
  WHERE market IN ('KOSPI', 'KOSDAQ') AND (delisted_on IS NULL OR delisted_on > as_of)
), p AS (
  SELECT date, ticker, name, close, market,
         CASE WHEN pf <> 0 THEN (f::DOUBLE / pf - 1) * 100 END AS return_pct
  FROM (
    SELECT *, lag(f) OVER (PARTITION BY ticker ORDER BY date) AS pf
    FROM (
      SELECT b.trade_date AS date, b.ticker, u.name, u.market, b.close,
             last_value(b.close IGNORE NULLS) OVER (PARTITION BY b.ticker ORDER BY b.trade_date
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f
      FROM (
        SELECT x.*, row_number() OVER (PARTITION BY trade_date, ticker ORDER BY batch_id DESC, seq DESC) AS rn
        FROM price_bars x, params, end_day WHERE trade_date BETWEEN as_of - 365 AND e
      ) b JOIN u ON b.ticker = u.ticker WHERE rn = 1
    )
  )
), f AS (
  SELECT x.trade_date AS date, x.ticker, x.bps,
         CASE WHEN isfinite(x.per) THEN x.per END AS per,
         CASE WHEN isfinite(x.pbr) THEN x.pbr END AS pbr, x.eps,
         CASE WHEN isfinite(x.div_yield) THEN x.div_yield END AS div_yield, x.dps
  FROM (
    SELECT y.*, row_number() OVER (PARTITION BY trade_date, ticker ORDER BY batch_id DESC, seq DESC) AS rn
    FROM fundamentals_raw y, params, end_day WHERE trade_date BETWEEN as_of - 365 AND e
  ) x
  WHERE rn = 1 AND x.ticker IN (SELECT ticker FROM u) AND x.ticker NOT IN (SELECT ticker FROM excluded)
), m AS (
  SELECT x.trade_date AS date, x.ticker, x.market_cap, x.volume, x.traded_value
  FROM (
    SELECT y.*, row_number() OVER (PARTITION BY trade_date, ticker ORDER BY batch_id DESC, seq DESC) AS rn
    FROM market_caps_raw y, params, end_day WHERE trade_date BETWEEN as_of - 365 AND e
  ) x
  WHERE rn = 1 AND x.ticker IN (SELECT ticker FROM u)
)
SELECT p.date, p.ticker, p.name, s.sector, p.close, p.return_pct, m.market_cap, m.volume,
       m.traded_value, f.bps, f.per, f.pbr, f.eps, f.div_yield, f.dps, p.market
FROM p
LEFT JOIN sector_map s ON p.ticker = s.ticker
LEFT JOIN f ON p.date = f.date AND p.ticker = f.ticker
LEFT JOIN m ON p.date = m.date AND p.ticker = m.ticker
