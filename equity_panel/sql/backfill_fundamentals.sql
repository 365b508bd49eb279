-- with: params, kospi
SELECT f.trade_date AS date, f.ticker, k.name, f.bps,
       CASE WHEN isfinite(f.per) THEN f.per END AS per,
       CASE WHEN isfinite(f.pbr) THEN f.pbr END AS pbr,
       f.eps,
       CASE WHEN isfinite(f.div_yield) THEN f.div_yield END AS div_yield,
       f.dps
FROM (
  SELECT *, row_number() OVER (PARTITION BY trade_date, ticker ORDER BY batch_id DESC, seq DESC) AS rn
  FROM fundamentals_raw, params WHERE trade_date BETWEEN as_of - 365 AND as_of
) f JOIN kospi k ON f.ticker = k.ticker
WHERE rn = 1
