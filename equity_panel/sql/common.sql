-- Shared building blocks of the reference statements (DuckDB dialect).
-- Each block is one common table expression; "needs" names the blocks it reads.

-- block: params
SELECT DATE '2025-01-01' AS as_of

-- block: end_day needs: params
SELECT max(day) AS e
FROM market_days, params
WHERE is_open AND day BETWEEN as_of - 8 AND as_of - 1

-- block: kospi needs: params
SELECT ticker, name, market
FROM ticker_universe, params
WHERE market = 'KOSPI' AND (delisted_on IS NULL OR delisted_on > as_of)

-- block: excluded
SELECT DISTINCT t AS ticker
FROM (SELECT unnest(excluded_tickers) AS t FROM exclusion_lists)
WHERE t IS NOT NULL

-- block: kospi_fund needs: kospi, excluded
SELECT * FROM kospi WHERE ticker NOT IN (SELECT ticker FROM excluded)

-- block: price_window needs: params, end_day
SELECT * EXCLUDE (rn) FROM (
  SELECT b.*, row_number() OVER (PARTITION BY trade_date, ticker ORDER BY batch_id DESC, seq DESC) AS rn
  FROM price_bars b, params, end_day
  WHERE trade_date BETWEEN as_of - 365 AND e
) WHERE rn = 1

-- block: price_store needs: price_window, kospi
SELECT date, ticker, name, close,
       CASE WHEN pf <> 0 THEN (f::DOUBLE / pf - 1) * 100 END AS return_pct
FROM (
  SELECT *, lag(f) OVER (PARTITION BY ticker ORDER BY date) AS pf
  FROM (
    SELECT p.trade_date AS date, p.ticker, k.name, p.close,
           last_value(p.close IGNORE NULLS) OVER (
             PARTITION BY p.ticker ORDER BY p.trade_date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f
    FROM price_window p JOIN kospi k ON p.ticker = k.ticker
  )
)

-- block: fund_store needs: params, end_day, kospi_fund
SELECT f.trade_date AS date, f.ticker, k.name, f.bps,
       CASE WHEN isfinite(f.per) THEN f.per END AS per,
       CASE WHEN isfinite(f.pbr) THEN f.pbr END AS pbr,
       f.eps,
       CASE WHEN isfinite(f.div_yield) THEN f.div_yield END AS div_yield,
       f.dps
FROM (
  SELECT *, row_number() OVER (PARTITION BY trade_date, ticker ORDER BY batch_id DESC, seq DESC) AS rn
  FROM fundamentals_raw, params, end_day
  WHERE trade_date BETWEEN as_of - 365 AND e
) f JOIN kospi_fund k ON f.ticker = k.ticker
WHERE rn = 1

-- block: mcap_store needs: params, end_day, kospi
SELECT m.trade_date AS date, m.ticker, k.name, m.market_cap, m.volume, m.traded_value
FROM (
  SELECT *, row_number() OVER (PARTITION BY trade_date, ticker ORDER BY batch_id DESC, seq DESC) AS rn
  FROM market_caps_raw, params, end_day
  WHERE trade_date BETWEEN as_of - 365 AND e
) m JOIN kospi k ON m.ticker = k.ticker
WHERE rn = 1

-- block: sector_map
SELECT CASE WHEN length(code) >= 6 THEN code ELSE lpad(code, 6, '0') END AS ticker, sector
FROM sector_sheet

-- block: panel needs: price_store, sector_map, fund_store, mcap_store
SELECT p.date, p.ticker, p.name, s.sector, p.close, p.return_pct,
       m.market_cap, m.volume, m.traded_value,
       f.bps, f.per, f.pbr, f.eps, f.div_yield, f.dps
FROM price_store p
LEFT JOIN sector_map s ON p.ticker = s.ticker
LEFT JOIN fund_store f ON p.date = f.date AND p.ticker = f.ticker
LEFT JOIN mcap_store m ON p.date = m.date AND p.ticker = m.ticker

-- block: clean needs: panel, excluded
SELECT date, ticker, name, sector, close, coalesce(return_pct, 0) AS return_pct,
       market_cap, volume, traded_value, bps, per, pbr, eps, div_yield, dps
FROM panel
WHERE ticker NOT IN (SELECT ticker FROM excluded)

-- block: failed_requests
SELECT batch_id, dataset, ticker, window_start, window_end,
       coalesce(error, 'missing columns: ' || array_to_string(missing, ', ')) AS reason
FROM (
  SELECT *, list_filter(
           CASE dataset
             WHEN 'price' THEN ['close']
             WHEN 'fundamental' THEN ['bps', 'per', 'pbr', 'eps', 'div_yield', 'dps']
             WHEN 'market_cap' THEN ['market_cap', 'volume', 'traded_value']
           END,
           lambda x: NOT list_contains(coalesce(fields, []::VARCHAR[]), x)) AS missing
  FROM fetch_requests
)
WHERE error IS NOT NULL OR len(missing) > 0

-- block: cross_base needs: clean
SELECT DISTINCT date, ticker, name, close, return_pct, market_cap, volume, traded_value,
       bps, per, pbr, eps, div_yield, dps
FROM clean

-- block: month_end needs: cross_base
SELECT date_trunc('month', date)::DATE AS month, ticker,
       max(date) AS date,
       arg_max(close, date) FILTER (WHERE close IS NOT NULL) AS close,
       max_by(struct_pack(market_cap, per, pbr, eps, bps), date) AS last_row
FROM cross_base
GROUP BY 1, 2

-- block: cross_section needs: month_end
SELECT month, ticker, date, close,
       last_row.market_cap AS market_cap, last_row.per AS per, last_row.pbr AS pbr,
       last_row.eps AS eps, last_row.bps AS bps
FROM month_end

-- block: monthly needs: cross_section
SELECT c.month, c.ticker,
       CASE WHEN p.close <> 0 THEN c.close::DOUBLE / p.close - 1 END AS monthly_return
FROM cross_section c
LEFT JOIN cross_section p ON p.ticker = c.ticker AND p.month = (c.month - INTERVAL 1 MONTH)::DATE

-- block: feature_inputs needs: clean
SELECT *,
       CASE WHEN market_cap > -1 THEN ln(1 + market_cap) END AS l_mcap,
       CASE WHEN volume > -1 THEN ln(1 + volume) END AS l_vol,
       CASE WHEN traded_value > -1 THEN ln(1 + traded_value) END AS l_tv
FROM clean

-- block: ticker_fit needs: feature_inputs
SELECT ticker,
       min(close) AS close_min, max(close) AS close_max,
       min(l_tv) AS tv_min, max(l_tv) AS tv_max,
       quantile_cont(pbr, 0.25) AS pbr_q25, quantile_cont(pbr, 0.5) AS pbr_q50,
       quantile_cont(pbr, 0.75) AS pbr_q75,
       avg(bps) AS bps_mean, stddev_pop(bps) AS bps_sd
FROM feature_inputs GROUP BY ticker

-- block: sector_fit needs: feature_inputs
SELECT sector,
       min(l_mcap) AS mcap_min, max(l_mcap) AS mcap_max,
       quantile_cont(per, 0.25) AS per_q25, quantile_cont(per, 0.5) AS per_q50,
       quantile_cont(per, 0.75) AS per_q75,
       quantile_cont(eps, 0.25) AS eps_q25, quantile_cont(eps, 0.5) AS eps_q50,
       quantile_cont(eps, 0.75) AS eps_q75
FROM feature_inputs WHERE sector IS NOT NULL GROUP BY sector

-- block: market_fit needs: feature_inputs
SELECT min(l_mcap) AS mcap_min, max(l_mcap) AS mcap_max,
       quantile_cont(l_vol, 0.25) AS vol_q25, quantile_cont(l_vol, 0.5) AS vol_q50,
       quantile_cont(l_vol, 0.75) AS vol_q75,
       min(div_yield) AS div_min, max(div_yield) AS div_max,
       min(dps) AS dps_min, max(dps) AS dps_max
FROM feature_inputs

-- block: features needs: feature_inputs, ticker_fit, sector_fit, market_fit
SELECT f.date, f.ticker, f.name, f.sector, f.close, f.return_pct, f.market_cap, f.volume,
       f.traded_value, f.bps, f.per, f.pbr, f.eps, f.div_yield, f.dps,
       (f.close - t.close_min) / (CASE WHEN t.close_max - t.close_min < 2.220446049250313e-15 THEN 1 ELSE t.close_max - t.close_min END) AS close_scaled,
       (f.l_mcap - s.mcap_min) / (CASE WHEN s.mcap_max - s.mcap_min < 2.220446049250313e-15 THEN 1 ELSE s.mcap_max - s.mcap_min END) AS market_cap_sector_scaled,
       (f.l_mcap - m.mcap_min) / (CASE WHEN m.mcap_max - m.mcap_min < 2.220446049250313e-15 THEN 1 ELSE m.mcap_max - m.mcap_min END) AS market_cap_scaled,
       (f.l_vol - m.vol_q50) / (CASE WHEN m.vol_q75 - m.vol_q25 < 2.220446049250313e-15 THEN 1 ELSE m.vol_q75 - m.vol_q25 END) AS volume_scaled,
       (f.l_tv - t.tv_min) / (CASE WHEN t.tv_max - t.tv_min < 2.220446049250313e-15 THEN 1 ELSE t.tv_max - t.tv_min END) AS traded_value_scaled,
       (f.per - s.per_q50) / (CASE WHEN s.per_q75 - s.per_q25 < 2.220446049250313e-15 THEN 1 ELSE s.per_q75 - s.per_q25 END) AS per_sector_scaled,
       (f.eps - s.eps_q50) / (CASE WHEN s.eps_q75 - s.eps_q25 < 2.220446049250313e-15 THEN 1 ELSE s.eps_q75 - s.eps_q25 END) AS eps_sector_scaled,
       (f.pbr - t.pbr_q50) / (CASE WHEN t.pbr_q75 - t.pbr_q25 < 2.220446049250313e-15 THEN 1 ELSE t.pbr_q75 - t.pbr_q25 END) AS pbr_sector_scaled,
       (f.bps - t.bps_mean) / (CASE WHEN t.bps_sd < 2.220446049250313e-15 THEN 1 ELSE t.bps_sd END) AS bps_sector_scaled,
       (f.div_yield - m.div_min) / (CASE WHEN m.div_max - m.div_min < 2.220446049250313e-15 THEN 1 ELSE m.div_max - m.div_min END) AS div_yield_scaled,
       (f.dps - m.dps_min) / (CASE WHEN m.dps_max - m.dps_min < 2.220446049250313e-15 THEN 1 ELSE m.dps_max - m.dps_min END) AS dps_scaled
FROM feature_inputs f
LEFT JOIN ticker_fit t ON f.ticker = t.ticker
LEFT JOIN sector_fit s ON f.sector = s.sector
CROSS JOIN market_fit m
