-- with: kospi_fund
SELECT f.trade_date AS date, f.ticker, k.name, f.bps,
       CASE WHEN isfinite(f.per) THEN f.per END AS per,
       CASE WHEN isfinite(f.pbr) THEN f.pbr END AS pbr,
       f.eps,
       CASE WHEN isfinite(f.div_yield) THEN f.div_yield END AS div_yield,
       f.dps, f.batch_id, f.seq
FROM fundamentals_raw f JOIN kospi_fund k ON f.ticker = k.ticker
WHERE f.trade_date BETWEEN DATE '2024-01-02' AND DATE '2024-12-30'
